-- Distinct user jobs per queue over trailing horizons before the hour after the newest log row.
WITH h AS (SELECT date_trunc('hour', max(modificationtime)) + INTERVAL 1 HOUR AS top FROM job_status_log),
hz AS (SELECT unnest([1, 3, 6, 12, 24]) AS interval_hours),
u AS (
  SELECT DISTINCT CAST(hz.interval_hours AS BIGINT) AS interval_hours, l.computingsite, l.pandaid,
    CASE WHEN jobstatus IN ('defined','assigned','activated','starting','sent') THEN 'queued'
         WHEN jobstatus IN ('running','holding','merging','transferring','finished','failed','closed','cancelled')
         THEN jobstatus END AS g
  FROM job_status_log l, h, hz
  WHERE l.prodsourcelabel = 'user' AND l.modificationtime < h.top
    AND l.modificationtime >= h.top - hz.interval_hours * INTERVAL 1 HOUR
),
c AS (
  SELECT interval_hours, computingsite,
    count(*) FILTER (WHERE g = 'queued') AS queued,
    count(*) FILTER (WHERE g = 'running') AS running,
    count(*) FILTER (WHERE g = 'holding') AS holding,
    count(*) FILTER (WHERE g = 'merging') AS merging,
    count(*) FILTER (WHERE g = 'transferring') AS transferring,
    count(*) FILTER (WHERE g = 'finished') AS finished,
    count(*) FILTER (WHERE g = 'failed') AS failed,
    count(*) FILTER (WHERE g = 'closed') AS closed,
    count(*) FILTER (WHERE g = 'cancelled') AS cancelled
  FROM u WHERE g IS NOT NULL GROUP BY interval_hours, computingsite
),
d AS (SELECT *, finished + failed + closed + cancelled AS completed FROM c)
SELECT (SELECT top FROM h) AS datetime, interval_hours, computingsite, queued, running, holding, merging,
  transferring, finished, failed, closed, cancelled, completed,
  CASE WHEN completed = 0 THEN 0.0 ELSE ((2 * queued * 10000 + completed) // (2 * completed)) / 10000.0 END AS utilization,
  CASE WHEN running = 0 THEN 0.0 ELSE ((2 * queued * 10000 + running) // (2 * running)) / 10000.0 END AS fullness,
  CASE WHEN completed = 0 THEN 0.0 ELSE ((2 * finished * 10000 + completed) // (2 * completed)) / 10000.0 END AS efficiency
FROM d
