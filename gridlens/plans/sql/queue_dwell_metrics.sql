-- Hourly entries, volumes and mean dwell seconds of all user jobs, with ratios that fall back
-- to the numerator (0 for efficiency) on a zero divisor; weighted ratios in 10^12 bytes.
WITH l AS (SELECT DISTINCT * FROM job_status_log),
r AS (
  SELECT *, date_trunc('hour', modificationtime) AS hour,
    lead(modificationtime) OVER (PARTITION BY pandaid, date_trunc('hour', modificationtime) ORDER BY modificationtime,
      coalesce(list_position(['pending','defined','waiting','throttled','assigned','activated','sent','starting','running','holding','merging','transferring','finished','failed','closed','cancelled'], jobstatus), 0), computingsite, prodsourcelabel NULLS FIRST) AS nxt
  FROM l
),
rows_ AS (
  SELECT hour, computingsite, pandaid, jobstatus,
    CASE WHEN jobstatus IN ('finished', 'failed', 'closed', 'cancelled') THEN 0
         ELSE CAST(epoch(coalesce(nxt, hour + INTERVAL 1 HOUR)) - epoch(modificationtime) AS BIGINT) END AS dwell
  FROM r
),
per_job AS (
  SELECT hour, computingsite, pandaid,
    max(CASE WHEN jobstatus = 'pending' THEN 1 ELSE 0 END) AS e_pending, sum(CASE WHEN jobstatus = 'pending' THEN dwell ELSE 0 END) AS w_pending,
    max(CASE WHEN jobstatus = 'defined' THEN 1 ELSE 0 END) AS e_defined, sum(CASE WHEN jobstatus = 'defined' THEN dwell ELSE 0 END) AS w_defined,
    max(CASE WHEN jobstatus = 'activated' THEN 1 ELSE 0 END) AS e_activated, sum(CASE WHEN jobstatus = 'activated' THEN dwell ELSE 0 END) AS w_activated,
    max(CASE WHEN jobstatus = 'sent' THEN 1 ELSE 0 END) AS e_sent, sum(CASE WHEN jobstatus = 'sent' THEN dwell ELSE 0 END) AS w_sent,
    max(CASE WHEN jobstatus = 'starting' THEN 1 ELSE 0 END) AS e_starting, sum(CASE WHEN jobstatus = 'starting' THEN dwell ELSE 0 END) AS w_starting,
    max(CASE WHEN jobstatus = 'assigned' THEN 1 ELSE 0 END) AS e_assigned, sum(CASE WHEN jobstatus = 'assigned' THEN dwell ELSE 0 END) AS w_assigned,
    max(CASE WHEN jobstatus = 'running' THEN 1 ELSE 0 END) AS e_running, sum(CASE WHEN jobstatus = 'running' THEN dwell ELSE 0 END) AS w_running,
    max(CASE WHEN jobstatus = 'holding' THEN 1 ELSE 0 END) AS e_holding, sum(CASE WHEN jobstatus = 'holding' THEN dwell ELSE 0 END) AS w_holding,
    max(CASE WHEN jobstatus = 'merging' THEN 1 ELSE 0 END) AS e_merging, sum(CASE WHEN jobstatus = 'merging' THEN dwell ELSE 0 END) AS w_merging,
    max(CASE WHEN jobstatus = 'transferring' THEN 1 ELSE 0 END) AS e_transferring, sum(CASE WHEN jobstatus = 'transferring' THEN dwell ELSE 0 END) AS w_transferring,
    max(CASE WHEN jobstatus = 'finished' THEN 1 ELSE 0 END) AS e_finished, sum(CASE WHEN jobstatus = 'finished' THEN dwell ELSE 0 END) AS w_finished,
    max(CASE WHEN jobstatus = 'failed' THEN 1 ELSE 0 END) AS e_failed, sum(CASE WHEN jobstatus = 'failed' THEN dwell ELSE 0 END) AS w_failed,
    max(CASE WHEN jobstatus = 'closed' THEN 1 ELSE 0 END) AS e_closed, sum(CASE WHEN jobstatus = 'closed' THEN dwell ELSE 0 END) AS w_closed,
    max(CASE WHEN jobstatus = 'cancelled' THEN 1 ELSE 0 END) AS e_cancelled, sum(CASE WHEN jobstatus = 'cancelled' THEN dwell ELSE 0 END) AS w_cancelled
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
f AS (SELECT DISTINCT pandaid, fileid, fsize, dataset, proddblock AS fb FROM files WHERE type = 'input'),
c AS (
  SELECT f.pandaid, f.fileid, max(coalesce(f.fsize, 0)) AS fsize,
    max(CASE WHEN f.dataset = j.proddblock THEN 1 ELSE 0 END) AS p,
    max(CASE WHEN (f.dataset = j.proddblock) IS NOT TRUE AND f.fb IS NOT NULL THEN 1 ELSE 0 END) AS s0
  FROM f JOIN j ON f.pandaid = j.pandaid GROUP BY f.pandaid, f.fileid
),
v AS (
  SELECT pandaid, sum(CASE WHEN p + CASE WHEN p = 1 THEN 0 ELSE s0 END > 0 THEN fsize ELSE 0 END) AS n_bytes
  FROM c GROUP BY pandaid
),
jv AS (
  SELECT j.pandaid, CASE WHEN v.pandaid IS NULL THEN j.in_b WHEN j.in_b > 0 THEN j.in_b ELSE v.n_bytes END AS volume,
    j.out_b AS outputfilebytes, j.creationtime, j.starttime, j.modificationtime AS job_modificationtime
  FROM j LEFT JOIN v ON v.pandaid = j.pandaid
),
x AS (SELECT p.*, jv.* EXCLUDE (pandaid) FROM per_job p JOIN jv ON jv.pandaid = p.pandaid),
g AS (
  SELECT hour, computingsite,
    CAST(sum(e_pending) AS BIGINT) AS pending_jobs, CAST(coalesce(sum(volume) FILTER (WHERE e_pending = 1), 0) AS BIGINT) AS pending_volume,
    CAST(sum(e_defined) AS BIGINT) AS defined_jobs, CAST(coalesce(sum(volume) FILTER (WHERE e_defined = 1), 0) AS BIGINT) AS defined_volume,
    CAST(sum(e_activated) AS BIGINT) AS activated_jobs, CAST(coalesce(sum(volume) FILTER (WHERE e_activated = 1), 0) AS BIGINT) AS activated_volume,
    CAST(sum(e_sent) AS BIGINT) AS sent_jobs, CAST(coalesce(sum(volume) FILTER (WHERE e_sent = 1), 0) AS BIGINT) AS sent_volume,
    CAST(sum(e_starting) AS BIGINT) AS starting_jobs, CAST(coalesce(sum(volume) FILTER (WHERE e_starting = 1), 0) AS BIGINT) AS starting_volume,
    CAST(sum(e_assigned) AS BIGINT) AS assigned_jobs, CAST(coalesce(sum(volume) FILTER (WHERE e_assigned = 1), 0) AS BIGINT) AS assigned_volume,
    CAST(sum(e_running) AS BIGINT) AS running_jobs, CAST(coalesce(sum(volume) FILTER (WHERE e_running = 1), 0) AS BIGINT) AS running_volume,
    CAST(sum(e_holding) AS BIGINT) AS holding_jobs, CAST(coalesce(sum(volume) FILTER (WHERE e_holding = 1), 0) AS BIGINT) AS holding_volume,
    CAST(sum(e_merging) AS BIGINT) AS merging_jobs, CAST(coalesce(sum(volume) FILTER (WHERE e_merging = 1), 0) AS BIGINT) AS merging_volume,
    CAST(sum(e_transferring) AS BIGINT) AS transferring_jobs, CAST(coalesce(sum(volume) FILTER (WHERE e_transferring = 1), 0) AS BIGINT) AS transferring_volume,
    CAST(sum(e_finished) AS BIGINT) AS finished_jobs, CAST(coalesce(sum(volume) FILTER (WHERE e_finished = 1), 0) AS BIGINT) AS finished_volume,
    CAST(sum(e_failed) AS BIGINT) AS failed_jobs, CAST(coalesce(sum(volume) FILTER (WHERE e_failed = 1), 0) AS BIGINT) AS failed_volume,
    CAST(sum(e_closed) AS BIGINT) AS closed_jobs, CAST(coalesce(sum(volume) FILTER (WHERE e_closed = 1), 0) AS BIGINT) AS closed_volume,
    CAST(sum(e_cancelled) AS BIGINT) AS cancelled_jobs, CAST(coalesce(sum(volume) FILTER (WHERE e_cancelled = 1), 0) AS BIGINT) AS cancelled_volume,
    CAST(sum(greatest(e_pending, e_defined, e_activated, e_sent, e_starting, e_assigned)) AS BIGINT) AS queued_jobs, CAST(coalesce(sum(volume) FILTER (WHERE greatest(e_pending, e_defined, e_activated, e_sent, e_starting, e_assigned) = 1), 0) AS BIGINT) AS queued_volume,
    CAST(sum(greatest(e_running, e_holding, e_merging, e_transferring)) AS BIGINT) AS executing_jobs, CAST(coalesce(sum(volume) FILTER (WHERE greatest(e_running, e_holding, e_merging, e_transferring) = 1), 0) AS BIGINT) AS executing_volume,
    CAST(sum(greatest(e_finished, e_failed, e_closed, e_cancelled)) AS BIGINT) AS completed_jobs, CAST(coalesce(sum(volume) FILTER (WHERE greatest(e_finished, e_failed, e_closed, e_cancelled) = 1), 0) AS BIGINT) AS completed_volume,
    count(*) AS jobs, CAST(coalesce(sum(volume), 0) AS BIGINT) AS input_volume,
    CAST(coalesce(sum(outputfilebytes), 0) AS BIGINT) AS output_volume,
    round(avg(w_pending)) AS avg_pending_seconds,
    round(avg(w_defined)) AS avg_defined_seconds,
    round(avg(w_activated)) AS avg_activated_seconds,
    round(avg(w_sent)) AS avg_sent_seconds,
    round(avg(w_starting)) AS avg_starting_seconds,
    round(avg(w_assigned)) AS avg_assigned_seconds,
    round(avg(w_running)) AS avg_running_seconds,
    round(avg(w_holding)) AS avg_holding_seconds,
    round(avg(w_merging)) AS avg_merging_seconds,
    round(avg(w_transferring)) AS avg_transferring_seconds,
    round(avg(w_pending + w_defined + w_activated + w_sent + w_starting + w_assigned)) AS avg_queue_seconds,
    round(avg(w_running + w_holding + w_merging + w_transferring)) AS avg_executing_seconds
  FROM x GROUP BY hour, computingsite
)
SELECT *,
  CASE WHEN CAST(completed_jobs AS DOUBLE) = 0 OR CAST(completed_jobs AS DOUBLE) IS NULL THEN CAST(queued_jobs AS DOUBLE) ELSE round((CAST(queued_jobs AS DOUBLE) / CAST(completed_jobs AS DOUBLE))::DECIMAL(38, 12), 4)::DOUBLE END AS utilization,
  CASE WHEN CAST(executing_jobs AS DOUBLE) = 0 OR CAST(executing_jobs AS DOUBLE) IS NULL THEN CAST(queued_jobs AS DOUBLE) ELSE round((CAST(queued_jobs AS DOUBLE) / CAST(executing_jobs AS DOUBLE))::DECIMAL(38, 12), 4)::DOUBLE END AS fullness,
  CASE WHEN CAST(completed_jobs AS DOUBLE) = 0 OR CAST(completed_jobs AS DOUBLE) IS NULL THEN 0.0 ELSE round((CAST(finished_jobs AS DOUBLE) / CAST(completed_jobs AS DOUBLE))::DECIMAL(38, 12), 4)::DOUBLE END AS efficiency,
  CASE WHEN (completed_volume / 1000000000000.0) = 0 OR (completed_volume / 1000000000000.0) IS NULL THEN (queued_volume / 1000000000000.0) ELSE round(((queued_volume / 1000000000000.0) / (completed_volume / 1000000000000.0))::DECIMAL(38, 12), 4)::DOUBLE END AS utilization_weighted,
  CASE WHEN (executing_volume / 1000000000000.0) = 0 OR (executing_volume / 1000000000000.0) IS NULL THEN (queued_volume / 1000000000000.0) ELSE round(((queued_volume / 1000000000000.0) / (executing_volume / 1000000000000.0))::DECIMAL(38, 12), 4)::DOUBLE END AS fullness_weighted,
  CASE WHEN (completed_volume / 1000000000000.0) = 0 OR (completed_volume / 1000000000000.0) IS NULL THEN 0.0 ELSE round(((finished_volume / 1000000000000.0) / (completed_volume / 1000000000000.0))::DECIMAL(38, 12), 4)::DOUBLE END AS efficiency_weighted
FROM g
