-- Hourly queued and executing spans of user jobs within the hour, outcomes, volumes in
-- 10^12 bytes, mean and median spans, and ratios with the numerator on a zero divisor.
WITH l AS (SELECT DISTINCT * FROM job_status_log),
r AS (
  SELECT *, date_trunc('hour', modificationtime) AS hour,
    lead(modificationtime) OVER (PARTITION BY pandaid, date_trunc('hour', modificationtime) ORDER BY modificationtime,
      coalesce(list_position(['pending','defined','waiting','throttled','assigned','activated','sent','starting','running','holding','merging','transferring','finished','failed','closed','cancelled'], jobstatus), 0), computingsite, prodsourcelabel NULLS FIRST) AS nxt
  FROM l
),
rows_ AS (
  SELECT hour, computingsite, pandaid, jobstatus, modificationtime,
    CASE WHEN jobstatus IN ('finished', 'failed', 'closed', 'cancelled') THEN 0
         ELSE CAST(epoch(coalesce(nxt, hour + INTERVAL 1 HOUR)) - epoch(modificationtime) AS BIGINT) END AS dwell
  FROM r
),
per_job AS (
  SELECT hour, computingsite, pandaid, coalesce(CAST(epoch(max(modificationtime + to_seconds(dwell)) FILTER (WHERE jobstatus IN ('pending', 'defined', 'activated', 'sent', 'starting', 'assigned', 'throttled'))) - epoch(min(modificationtime) FILTER (WHERE jobstatus IN ('pending', 'defined', 'activated', 'sent', 'starting', 'assigned', 'throttled'))) AS BIGINT), 0) AS waiting_span,
    coalesce(CAST(epoch(max(modificationtime + to_seconds(dwell)) FILTER (WHERE jobstatus IN ('running', 'holding', 'merging', 'transferring'))) - epoch(min(modificationtime) FILTER (WHERE jobstatus IN ('running', 'holding', 'merging', 'transferring'))) AS BIGINT), 0) AS executing_span,
    max(CASE WHEN jobstatus = 'finished' THEN 1 ELSE 0 END) AS fin,
    CASE WHEN max(CASE WHEN jobstatus = 'finished' THEN 1 ELSE 0 END) = 1 THEN 0
         ELSE max(CASE WHEN jobstatus IN ('failed', 'closed', 'cancelled') THEN 1 ELSE 0 END) END AS fail
  FROM rows_ GROUP BY hour, computingsite, pandaid
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pandaid ORDER BY CASE store WHEN 'recent' THEN 1 WHEN 'archive' THEN 2
      WHEN 'active' THEN 3 WHEN 'waiting' THEN 4 WHEN 'defined' THEN 5 ELSE 6 END) AS rn,
    max(coalesce(inputfilebytes, 0)) OVER (PARTITION BY pandaid) AS in_b,
    max(coalesce(outputfilebytes, 0)) OVER (PARTITION BY pandaid) AS out_b
  FROM jobs
),
j AS (SELECT * FROM ranked WHERE rn = 1 AND prodsourcelabel = 'user'),
jv AS (SELECT pandaid, in_b AS volume FROM j),
x AS (SELECT p.*, jv.volume FROM per_job p JOIN jv ON jv.pandaid = p.pandaid),
g AS (
  SELECT hour, computingsite,
    count(*) FILTER (WHERE waiting_span > 0) AS queued_jobs, coalesce(sum(volume) FILTER (WHERE waiting_span > 0), 0) / 1000000000000.0 AS queued_volume,
    count(*) FILTER (WHERE executing_span > 0) AS executing_jobs, coalesce(sum(volume) FILTER (WHERE executing_span > 0), 0) / 1000000000000.0 AS executing_volume,
    count(*) FILTER (WHERE fin = 1) AS finished_jobs, coalesce(sum(volume) FILTER (WHERE fin = 1), 0) / 1000000000000.0 AS finished_volume,
    count(*) FILTER (WHERE fail = 1) AS failed_jobs, coalesce(sum(volume) FILTER (WHERE fail = 1), 0) / 1000000000000.0 AS failed_volume,
    count(*) FILTER (WHERE fin + fail = 1) AS completed_jobs, coalesce(sum(volume) FILTER (WHERE fin + fail = 1), 0) / 1000000000000.0 AS completed_volume,
    round(avg(waiting_span)) AS avg_waiting_span, round(median(waiting_span)) AS median_waiting_span,
    round(avg(executing_span)) AS avg_executing_span, round(median(executing_span)) AS median_executing_span
  FROM x GROUP BY hour, computingsite
)
SELECT *,
  CASE WHEN CAST(completed_jobs AS DOUBLE) = 0 OR CAST(completed_jobs AS DOUBLE) IS NULL THEN CAST(queued_jobs AS DOUBLE) ELSE round((CAST(queued_jobs AS DOUBLE) / CAST(completed_jobs AS DOUBLE))::DECIMAL(38, 12), 4)::DOUBLE END AS utilization,
  CASE WHEN CAST(completed_jobs AS DOUBLE) = 0 OR CAST(completed_jobs AS DOUBLE) IS NULL THEN CAST(executing_jobs AS DOUBLE) ELSE round((CAST(executing_jobs AS DOUBLE) / CAST(completed_jobs AS DOUBLE))::DECIMAL(38, 12), 4)::DOUBLE END AS fullness,
  CASE WHEN CAST(completed_jobs AS DOUBLE) = 0 OR CAST(completed_jobs AS DOUBLE) IS NULL THEN 0.0 ELSE round((CAST(finished_jobs AS DOUBLE) / CAST(completed_jobs AS DOUBLE))::DECIMAL(38, 12), 4)::DOUBLE END AS efficiency,
  CASE WHEN completed_volume = 0 OR completed_volume IS NULL THEN queued_volume ELSE round((queued_volume / completed_volume)::DECIMAL(38, 12), 4)::DOUBLE END AS utilization_weighted,
  CASE WHEN completed_volume = 0 OR completed_volume IS NULL THEN executing_volume ELSE round((executing_volume / completed_volume)::DECIMAL(38, 12), 4)::DOUBLE END AS fullness_weighted,
  CASE WHEN completed_volume = 0 OR completed_volume IS NULL THEN 0.0 ELSE round((finished_volume / completed_volume)::DECIMAL(38, 12), 4)::DOUBLE END AS efficiency_weighted
FROM g
