-- Hourly distinct user jobs per queue by state group, with half-up ratios.
WITH u AS (
  SELECT DISTINCT computingsite, date_trunc('hour', modificationtime) AS period, pandaid,
    CASE WHEN jobstatus IN ('defined','assigned','activated','starting') THEN 'queued'
         WHEN jobstatus IN ('running','finished','failed','closed','cancelled') THEN jobstatus END AS g
  FROM job_status_log WHERE prodsourcelabel = 'user'
),
c AS (
  SELECT computingsite, period,
    count(*) FILTER (WHERE g = 'queued') AS queued,
    count(*) FILTER (WHERE g = 'running') AS running,
    count(*) FILTER (WHERE g = 'finished') AS finished,
    count(*) FILTER (WHERE g = 'failed') AS failed,
    count(*) FILTER (WHERE g = 'closed') AS closed,
    count(*) FILTER (WHERE g = 'cancelled') AS cancelled
  FROM u WHERE g IS NOT NULL GROUP BY computingsite, period
),
d AS (SELECT *, finished + failed + closed + cancelled AS completed FROM c)
SELECT computingsite, period, queued, running, finished, failed, closed, cancelled, completed,
  CASE WHEN completed = 0 THEN 0.0 ELSE ((2 * queued * 10000 + completed) // (2 * completed)) / 10000.0 END AS utilization,
  CASE WHEN running = 0 THEN 0.0 ELSE ((2 * queued * 10000 + running) // (2 * running)) / 10000.0 END AS fullness,
  CASE WHEN completed = 0 THEN 0.0 ELSE ((2 * finished * 10000 + completed) // (2 * completed)) / 10000.0 END AS efficiency
FROM d
