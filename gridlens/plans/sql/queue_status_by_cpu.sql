-- Archived jobs (recent over long archive) per job queue and CPU type over the last log hour.
WITH h AS (SELECT date_trunc('hour', max(modificationtime)) + INTERVAL 1 HOUR AS top FROM job_status_log),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pandaid ORDER BY CASE store WHEN 'recent' THEN 1 ELSE 2 END) AS rn
  FROM jobs WHERE store IN ('recent', 'archive')
),
j AS (SELECT pandaid, computingsite, cpuconsumptionunit FROM ranked, h WHERE rn = 1 AND modificationtime < h.top),
u AS (
  SELECT DISTINCT j.computingsite, j.cpuconsumptionunit, l.pandaid,
    CASE WHEN jobstatus IN ('defined','assigned','activated','starting') THEN 'queued'
         WHEN jobstatus IN ('running','transferring','finished','failed','closed','cancelled') THEN jobstatus END AS g
  FROM job_status_log l JOIN j ON l.pandaid = j.pandaid, h
  WHERE l.modificationtime >= h.top - INTERVAL 1 HOUR AND l.modificationtime < h.top
),
c AS (
  SELECT computingsite, cpuconsumptionunit,
    count(*) FILTER (WHERE g = 'queued') AS queued,
    count(*) FILTER (WHERE g = 'running') AS running,
    count(*) FILTER (WHERE g = 'transferring') AS transferring,
    count(*) FILTER (WHERE g = 'finished') AS finished,
    count(*) FILTER (WHERE g = 'failed') AS failed,
    count(*) FILTER (WHERE g = 'closed') AS closed,
    count(*) FILTER (WHERE g = 'cancelled') AS cancelled
  FROM u WHERE g IS NOT NULL GROUP BY computingsite, cpuconsumptionunit
),
d AS (SELECT *, finished + failed + closed + cancelled AS completed FROM c)
SELECT (SELECT top FROM h) AS datetime, computingsite, cpuconsumptionunit, queued, running, transferring,
  finished, failed, closed, cancelled, completed,
  CASE WHEN completed = 0 THEN 0.0 ELSE ((2 * queued * 10000 + completed) // (2 * completed)) / 10000.0 END AS utilization,
  CASE WHEN running = 0 THEN 0.0 ELSE ((2 * queued * 10000 + running) // (2 * running)) / 10000.0 END AS fullness,
  CASE WHEN completed = 0 THEN 0.0 ELSE ((2 * finished * 10000 + completed) // (2 * completed)) / 10000.0 END AS efficiency
FROM d
