-- Daily run statistics per queue: pairs of a user job's rows on one queue around a running row.
WITH l AS (SELECT DISTINCT * FROM job_status_log WHERE prodsourcelabel = 'user' AND jobstatus IN ('running','finished')),
p AS (
  SELECT computingsite, jobstatus, modificationtime,
    lead(modificationtime) OVER (PARTITION BY pandaid, computingsite
      ORDER BY modificationtime, CASE jobstatus WHEN 'activated' THEN 0 WHEN 'running' THEN 1 ELSE 2 END) AS other
  FROM l
),
v AS (
  SELECT computingsite, CAST(modificationtime AS DATE) AS day, CAST(epoch(other) - epoch(modificationtime) AS BIGINT) AS x
  FROM p WHERE jobstatus = 'running' AND other IS NOT NULL
),
freq AS (
  SELECT computingsite, day, x, row_number() OVER (PARTITION BY computingsite, day ORDER BY count(*) DESC, x) AS r
  FROM v GROUP BY computingsite, day, x
)
SELECT v.computingsite, v.day,
  CAST((2 * sum(v.x) + count(*)) // (2 * count(*)) AS DOUBLE) AS mean_run,
  round(median(v.x)) AS median_run,
  CAST(max(v.x) AS DOUBLE) AS max_run,
  CAST(min(v.x) AS DOUBLE) AS min_run,
  CAST(any_value(f.x) AS DOUBLE) AS mode_run,
  CASE WHEN count(*) = 1 THEN 0.0 ELSE round(stddev_samp(v.x)) END AS stddev_run
FROM v JOIN freq f ON f.computingsite = v.computingsite AND f.day = v.day AND f.r = 1
GROUP BY v.computingsite, v.day
