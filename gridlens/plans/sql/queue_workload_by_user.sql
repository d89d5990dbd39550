-- Hourly user-job workload per queue, share, user, transformation and resource type: each
-- hour range-joined to the intervals it can see (two days back), one outcome per job and hour.
WITH log AS (SELECT DISTINCT * FROM job_status_log),
iv AS (
  SELECT *, lead(modificationtime) OVER (PARTITION BY pandaid ORDER BY modificationtime,
    coalesce(list_position(['pending','defined','waiting','throttled','assigned','activated','sent',
      'starting','running','holding','merging','transferring','finished','failed','closed','cancelled'],
      jobstatus), 0), computingsite, prodsourcelabel NULLS FIRST) AS next_time,
    jobstatus IN ('finished', 'failed', 'closed', 'cancelled') AS is_end,
    CASE WHEN jobstatus IN ('pending','defined','waiting','throttled','assigned','activated','sent','starting')
           THEN 'waiting'
         WHEN jobstatus = 'running' THEN 'running'
         WHEN jobstatus IN ('holding','merging','transferring') THEN 'finalizing'
         ELSE jobstatus END AS phase
  FROM log
),
b AS (SELECT date_trunc('hour', min(modificationtime)) AS lo, date_trunc('hour', max(modificationtime)) AS hi
      FROM job_status_log),
hours AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS s FROM b),
seen AS (
  SELECT h.s, iv.pandaid, iv.computingsite, iv.prodsourcelabel, iv.phase, iv.is_end, iv.jobstatus,
    iv.modificationtime,
    greatest(iv.modificationtime, h.s) AS cs,
    CASE WHEN iv.is_end THEN greatest(iv.modificationtime, h.s)
         ELSE least(coalesce(iv.next_time, h.s + INTERVAL 1 HOUR), h.s + INTERVAL 1 HOUR) END AS ce
  FROM iv JOIN hours h
    ON iv.modificationtime >= h.s - INTERVAL 2 DAY AND iv.modificationtime < h.s + INTERVAL 1 HOUR
  WHERE ((iv.is_end AND iv.modificationtime >= h.s)
     OR (NOT iv.is_end AND (iv.modificationtime >= h.s OR iv.next_time >= h.s OR iv.next_time IS NULL)))
),
spans AS (
  SELECT s, pandaid, computingsite, phase,
    CASE WHEN bool_or(is_end) THEN 0 ELSE CAST(epoch(max(ce)) - epoch(min(cs)) AS BIGINT) END AS d
  FROM seen GROUP BY ALL
),
per_job AS (
  SELECT s, pandaid, computingsite,
    max(d) FILTER (WHERE phase = 'waiting') AS d_waiting,
    max(d) FILTER (WHERE phase = 'running') AS d_running,
    max(d) FILTER (WHERE phase = 'finalizing') AS d_finalizing,
    CASE max(CASE WHEN phase = 'finished' THEN 2 WHEN phase IN ('failed', 'closed', 'cancelled') THEN 1 ELSE 0 END)
      WHEN 2 THEN 'finished' WHEN 1 THEN 'failed' ELSE 'not_completed' END AS outcome
  FROM spans GROUP BY s, pandaid, computingsite
),
ranked AS (
  SELECT pandaid, prodsourcelabel, gshare, produsername, transformation, resource_type,
    max(coalesce(inputfilebytes, 0)) OVER (PARTITION BY pandaid) AS bytes,
    row_number() OVER (PARTITION BY pandaid ORDER BY
      CASE store WHEN 'recent' THEN 1 WHEN 'archive' THEN 2 WHEN 'active' THEN 3 WHEN 'waiting' THEN 4
        WHEN 'defined' THEN 5 ELSE 6 END) AS rn
  FROM jobs
),
x AS (
  SELECT p.*, r.gshare, r.produsername, r.transformation, r.resource_type, r.bytes
  FROM per_job p JOIN ranked r ON r.pandaid = p.pandaid AND r.rn = 1 AND r.prodsourcelabel = 'user'
)
SELECT s AS start_time, s + INTERVAL 1 HOUR AS end_time, computingsite, gshare, produsername, transformation,
  resource_type,
    count(d_waiting) AS waiting_jobs,
    CAST(coalesce(sum(bytes) FILTER (WHERE d_waiting IS NOT NULL), 0) AS BIGINT) AS waiting_input_volume,
    coalesce(CAST((2 * sum(d_waiting) + count(d_waiting)) // nullif(2 * count(d_waiting), 0) AS DOUBLE), 0.0) AS avg_waiting_duration,
    coalesce(round(median(d_waiting)), 0.0) AS median_waiting_duration,
    count(d_running) AS running_jobs,
    CAST(coalesce(sum(bytes) FILTER (WHERE d_running IS NOT NULL), 0) AS BIGINT) AS running_input_volume,
    coalesce(CAST((2 * sum(d_running) + count(d_running)) // nullif(2 * count(d_running), 0) AS DOUBLE), 0.0) AS avg_running_duration,
    coalesce(round(median(d_running)), 0.0) AS median_running_duration,
    count(d_finalizing) AS finalizing_jobs,
    CAST(coalesce(sum(bytes) FILTER (WHERE d_finalizing IS NOT NULL), 0) AS BIGINT) AS finalizing_input_volume,
    coalesce(CAST((2 * sum(d_finalizing) + count(d_finalizing)) // nullif(2 * count(d_finalizing), 0) AS DOUBLE), 0.0) AS avg_finalizing_duration,
    coalesce(round(median(d_finalizing)), 0.0) AS median_finalizing_duration,
    count(*) FILTER (WHERE outcome = 'finished') AS finished_jobs,
    CAST(coalesce(sum(bytes) FILTER (WHERE outcome = 'finished'), 0) AS BIGINT) AS finished_input_volume,
    count(*) FILTER (WHERE outcome = 'failed') AS failed_jobs,
    CAST(coalesce(sum(bytes) FILTER (WHERE outcome = 'failed'), 0) AS BIGINT) AS failed_input_volume,
    count(*) FILTER (WHERE outcome = 'not_completed') AS not_completed_jobs,
    CAST(coalesce(sum(bytes) FILTER (WHERE outcome = 'not_completed'), 0) AS BIGINT) AS not_completed_input_volume
FROM x GROUP BY s, computingsite, gshare, produsername, transformation, resource_type
