-- Hourly counts and mean clipped durations of the states entered in each hour, with one
-- outcome per job and hour: each hour range-joined to the intervals it can see.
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
    ON iv.modificationtime >= h.s - INTERVAL 4 DAY AND iv.modificationtime < h.s + INTERVAL 1 HOUR
  WHERE ((iv.is_end AND iv.modificationtime >= h.s)
     OR (NOT iv.is_end AND (iv.modificationtime >= h.s OR iv.next_time >= h.s OR iv.next_time IS NULL)))
    AND iv.modificationtime >= h.s
),
per_job AS (
  SELECT s, pandaid, computingsite, prodsourcelabel,
    avg(CAST(epoch(ce) - epoch(cs) AS BIGINT)) FILTER (WHERE jobstatus = 'pending') AS d_pending,
    avg(CAST(epoch(ce) - epoch(cs) AS BIGINT)) FILTER (WHERE jobstatus = 'defined') AS d_defined,
    avg(CAST(epoch(ce) - epoch(cs) AS BIGINT)) FILTER (WHERE jobstatus = 'activated') AS d_activated,
    avg(CAST(epoch(ce) - epoch(cs) AS BIGINT)) FILTER (WHERE jobstatus = 'sent') AS d_sent,
    avg(CAST(epoch(ce) - epoch(cs) AS BIGINT)) FILTER (WHERE jobstatus = 'starting') AS d_starting,
    avg(CAST(epoch(ce) - epoch(cs) AS BIGINT)) FILTER (WHERE jobstatus = 'assigned') AS d_assigned,
    avg(CAST(epoch(ce) - epoch(cs) AS BIGINT)) FILTER (WHERE jobstatus = 'running') AS d_running,
    avg(CAST(epoch(ce) - epoch(cs) AS BIGINT)) FILTER (WHERE jobstatus = 'holding') AS d_holding,
    avg(CAST(epoch(ce) - epoch(cs) AS BIGINT)) FILTER (WHERE jobstatus = 'merging') AS d_merging,
    avg(CAST(epoch(ce) - epoch(cs) AS BIGINT)) FILTER (WHERE jobstatus = 'transferring') AS d_transferring,
    max(CASE WHEN jobstatus = 'finished' THEN 2 WHEN jobstatus IN ('failed', 'closed', 'cancelled') THEN 1 ELSE 0 END)
      AS e
  FROM seen GROUP BY s, pandaid, computingsite, prodsourcelabel
),
ranked AS (
  SELECT pandaid, resource_type, gshare,
    max(coalesce(inputfilebytes, 0)) OVER (PARTITION BY pandaid) AS bytes,
    row_number() OVER (PARTITION BY pandaid ORDER BY
      CASE store WHEN 'recent' THEN 1 WHEN 'archive' THEN 2 WHEN 'active' THEN 3 WHEN 'waiting' THEN 4
        WHEN 'defined' THEN 5 ELSE 6 END) AS rn
  FROM jobs
),
x AS (SELECT p.*, r.resource_type, r.gshare FROM per_job p LEFT JOIN ranked r ON r.pandaid = p.pandaid AND r.rn = 1)
SELECT s AS start_time, s + INTERVAL 1 HOUR AS end_time, computingsite, prodsourcelabel, resource_type, gshare,
    count(d_pending) AS pending_jobs, coalesce(round(avg(d_pending)), 0.0) AS avg_pending_duration,
    count(d_defined) AS defined_jobs, coalesce(round(avg(d_defined)), 0.0) AS avg_defined_duration,
    count(d_activated) AS activated_jobs, coalesce(round(avg(d_activated)), 0.0) AS avg_activated_duration,
    count(d_sent) AS sent_jobs, coalesce(round(avg(d_sent)), 0.0) AS avg_sent_duration,
    count(d_starting) AS starting_jobs, coalesce(round(avg(d_starting)), 0.0) AS avg_starting_duration,
    count(d_assigned) AS assigned_jobs, coalesce(round(avg(d_assigned)), 0.0) AS avg_assigned_duration,
    count(d_running) AS running_jobs, coalesce(round(avg(d_running)), 0.0) AS avg_running_duration,
    count(d_holding) AS holding_jobs, coalesce(round(avg(d_holding)), 0.0) AS avg_holding_duration,
    count(d_merging) AS merging_jobs, coalesce(round(avg(d_merging)), 0.0) AS avg_merging_duration,
    count(d_transferring) AS transferring_jobs, coalesce(round(avg(d_transferring)), 0.0) AS avg_transferring_duration,
    count(*) FILTER (WHERE e = 2) AS finished_jobs, count(*) FILTER (WHERE e = 1) AS failed_jobs,
    count(*) FILTER (WHERE e = 0) AS not_completed_jobs
FROM x GROUP BY s, computingsite, prodsourcelabel, resource_type, gshare
