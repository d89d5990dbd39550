-- Quartiles of waits and runs over the seven days before each day, straight from the log.
WITH l AS (SELECT DISTINCT * FROM job_status_log WHERE prodsourcelabel = 'user'),
waits AS (
  SELECT *, lag(modificationtime) OVER (PARTITION BY pandaid, computingsite ORDER BY modificationtime, jobstatus) AS other
  FROM l WHERE jobstatus IN ('activated', 'running')
),
runs AS (
  SELECT *, lead(modificationtime) OVER (PARTITION BY pandaid, computingsite ORDER BY modificationtime, jobstatus DESC) AS other
  FROM l WHERE jobstatus IN ('running', 'finished')
),
v AS (
  SELECT CAST(modificationtime AS DATE) AS at, computingsite, 'wait' AS measure, epoch(modificationtime) - epoch(other) AS x
  FROM waits WHERE jobstatus = 'running' AND other IS NOT NULL
  UNION ALL
  SELECT CAST(modificationtime AS DATE), computingsite, 'run', epoch(other) - epoch(modificationtime)
  FROM runs WHERE jobstatus = 'running' AND other IS NOT NULL
),
days AS (
  SELECT CAST(unnest(generate_series(min(CAST(modificationtime AS DATE)) + INTERVAL 1 DAY,
                                     max(CAST(modificationtime AS DATE)) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day
  FROM job_status_log
)
SELECT day, computingsite, measure, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
FROM v JOIN days ON v.at < day AND v.at >= day - INTERVAL 7 DAY
GROUP BY GROUPING SETS ((day, computingsite, measure), (day, measure))
