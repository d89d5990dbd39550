-- Hourly jobs per raw state with mean clipped and total durations (repeat visits averaged
-- per job first), with the newest catalogue and architecture of the hour's day.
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
  SELECT h.s, iv.pandaid, iv.computingsite, iv.prodsourcelabel, iv.jobstatus,
    CASE WHEN iv.is_end THEN 0
         ELSE epoch(least(coalesce(iv.next_time, h.s + INTERVAL 1 HOUR), h.s + INTERVAL 1 HOUR))
              - epoch(greatest(iv.modificationtime, h.s)) END AS d,
    CASE WHEN iv.is_end THEN 0
         ELSE epoch(least(coalesce(iv.next_time, h.s + INTERVAL 1 HOUR), h.s + INTERVAL 1 HOUR))
              - epoch(iv.modificationtime) END AS td
  FROM iv JOIN hours h
    ON iv.modificationtime >= h.s - INTERVAL 4 DAY AND iv.modificationtime < h.s + INTERVAL 1 HOUR
  WHERE (iv.is_end AND iv.modificationtime >= h.s)
     OR (NOT iv.is_end AND (iv.modificationtime >= h.s OR iv.next_time >= h.s OR iv.next_time IS NULL))
),
per_state AS (
  SELECT s, pandaid, computingsite, prodsourcelabel, jobstatus, avg(d) AS d, avg(td) AS td FROM seen GROUP BY ALL
),
per_job AS (
  SELECT s, pandaid, computingsite, prodsourcelabel,
    max(d) FILTER (WHERE jobstatus = 'pending') AS d_pending, max(td) FILTER (WHERE jobstatus = 'pending') AS td_pending,
    max(d) FILTER (WHERE jobstatus = 'defined') AS d_defined, max(td) FILTER (WHERE jobstatus = 'defined') AS td_defined,
    max(d) FILTER (WHERE jobstatus = 'activated') AS d_activated, max(td) FILTER (WHERE jobstatus = 'activated') AS td_activated,
    max(d) FILTER (WHERE jobstatus = 'sent') AS d_sent, max(td) FILTER (WHERE jobstatus = 'sent') AS td_sent,
    max(d) FILTER (WHERE jobstatus = 'starting') AS d_starting, max(td) FILTER (WHERE jobstatus = 'starting') AS td_starting,
    max(d) FILTER (WHERE jobstatus = 'assigned') AS d_assigned, max(td) FILTER (WHERE jobstatus = 'assigned') AS td_assigned,
    max(d) FILTER (WHERE jobstatus = 'throttled') AS d_throttled, max(td) FILTER (WHERE jobstatus = 'throttled') AS td_throttled,
    max(d) FILTER (WHERE jobstatus = 'running') AS d_running, max(td) FILTER (WHERE jobstatus = 'running') AS td_running,
    max(d) FILTER (WHERE jobstatus = 'holding') AS d_holding, max(td) FILTER (WHERE jobstatus = 'holding') AS td_holding,
    max(d) FILTER (WHERE jobstatus = 'merging') AS d_merging, max(td) FILTER (WHERE jobstatus = 'merging') AS td_merging,
    max(d) FILTER (WHERE jobstatus = 'transferring') AS d_transferring, max(td) FILTER (WHERE jobstatus = 'transferring') AS td_transferring,
    max(1) FILTER (WHERE jobstatus = 'finished') AS e_finished,
    max(1) FILTER (WHERE jobstatus = 'failed') AS e_failed,
    max(1) FILTER (WHERE jobstatus = 'closed') AS e_closed,
    max(1) FILTER (WHERE jobstatus = 'cancelled') AS e_cancelled
  FROM per_state GROUP BY s, pandaid, computingsite, prodsourcelabel
),
ranked AS (
  SELECT pandaid, resource_type, gshare, actualcorecount, cpuconsumptiontime,
    row_number() OVER (PARTITION BY pandaid ORDER BY
      CASE store WHEN 'recent' THEN 1 WHEN 'archive' THEN 2 WHEN 'active' THEN 3 WHEN 'waiting' THEN 4
        WHEN 'defined' THEN 5 ELSE 6 END) AS rn
  FROM jobs
),
x AS (
  SELECT p.*, r.resource_type, r.gshare, r.actualcorecount, r.cpuconsumptiontime
  FROM per_job p LEFT JOIN ranked r ON r.pandaid = p.pandaid AND r.rn = 1
),
w AS (
  SELECT s AS start_time, s + INTERVAL 1 HOUR AS end_time, computingsite, prodsourcelabel, resource_type, gshare,
    count(d_pending) AS pending_jobs, coalesce(round(avg(d_pending)), 0.0) AS avg_pending_duration,
    coalesce(round(avg(td_pending)), 0.0) AS avg_pending_total_duration,
    count(d_defined) AS defined_jobs, coalesce(round(avg(d_defined)), 0.0) AS avg_defined_duration,
    coalesce(round(avg(td_defined)), 0.0) AS avg_defined_total_duration,
    count(d_activated) AS activated_jobs, coalesce(round(avg(d_activated)), 0.0) AS avg_activated_duration,
    coalesce(round(avg(td_activated)), 0.0) AS avg_activated_total_duration,
    count(d_sent) AS sent_jobs, coalesce(round(avg(d_sent)), 0.0) AS avg_sent_duration,
    coalesce(round(avg(td_sent)), 0.0) AS avg_sent_total_duration,
    count(d_starting) AS starting_jobs, coalesce(round(avg(d_starting)), 0.0) AS avg_starting_duration,
    coalesce(round(avg(td_starting)), 0.0) AS avg_starting_total_duration,
    count(d_assigned) AS assigned_jobs, coalesce(round(avg(d_assigned)), 0.0) AS avg_assigned_duration,
    coalesce(round(avg(td_assigned)), 0.0) AS avg_assigned_total_duration,
    count(d_throttled) AS throttled_jobs, coalesce(round(avg(d_throttled)), 0.0) AS avg_throttled_duration,
    coalesce(round(avg(td_throttled)), 0.0) AS avg_throttled_total_duration,
    count(d_running) AS running_jobs, coalesce(round(avg(d_running)), 0.0) AS avg_running_duration,
    coalesce(round(avg(td_running)), 0.0) AS avg_running_total_duration,
    count(d_holding) AS holding_jobs, coalesce(round(avg(d_holding)), 0.0) AS avg_holding_duration,
    coalesce(round(avg(td_holding)), 0.0) AS avg_holding_total_duration,
    count(d_merging) AS merging_jobs, coalesce(round(avg(d_merging)), 0.0) AS avg_merging_duration,
    coalesce(round(avg(td_merging)), 0.0) AS avg_merging_total_duration,
    count(d_transferring) AS transferring_jobs, coalesce(round(avg(d_transferring)), 0.0) AS avg_transferring_duration,
    coalesce(round(avg(td_transferring)), 0.0) AS avg_transferring_total_duration,
    count(e_finished) AS finished_jobs,
    count(e_failed) AS failed_jobs,
    count(e_closed) AS closed_jobs,
    count(e_cancelled) AS cancelled_jobs,
    CAST(coalesce(sum(actualcorecount) FILTER (WHERE d_running IS NOT NULL), 0) AS BIGINT) AS running_slots,
    coalesce(round(avg(cpuconsumptiontime) FILTER (WHERE d_running IS NOT NULL)), 0.0) AS avg_running_cpu,
    count(e_failed) + count(e_closed) + count(e_cancelled) AS not_completed_jobs
  FROM x GROUP BY s, computingsite, prodsourcelabel, resource_type, gshare
),
d AS (
  SELECT CAST(datetime AS DATE) AS day, body,
    row_number() OVER (PARTITION BY CAST(datetime AS DATE) ORDER BY datetime DESC, body DESC) AS rn
  FROM feed_documents WHERE feed = 'queues'
),
k AS (SELECT day, body, unnest(json_keys(body)) AS key FROM d WHERE rn = 1),
v AS (SELECT day, key, json_extract(body, '$."' || key || '"') AS v FROM k),
cat AS (
  SELECT day, key AS queue, json_extract_string(v, '$.atlas_site') AS site,
    json_extract_string(v, '$.cloud') AS cloud,
    coalesce(TRY_CAST(json_extract_string(v, '$.tier_level') AS BIGINT), 0) AS tier_level,
    CASE WHEN coalesce(TRY_CAST(json_extract_string(v, '$.transferringlimit') AS BIGINT), 0) = 0 THEN 2000
         ELSE TRY_CAST(json_extract_string(v, '$.transferringlimit') AS BIGINT) END AS transferring_limit,
    json_extract_string(v, '$.status') AS status, json_extract_string(v, '$.state') AS state,
    json_extract_string(v, '$.resource_type') AS cric_resource_type,
    coalesce(TRY_CAST(json_extract_string(v, '$.nodes') AS BIGINT), 0) AS nodes,
    coalesce(TRY_CAST(json_extract_string(v, '$.corepower') AS DOUBLE), 0.0) AS corepower,
    coalesce(TRY_CAST(json_extract_string(v, '$.corecount') AS DOUBLE), 0.0) AS corecount,
    CASE WHEN coalesce(json_extract_string(v, '$.region'), '') = '' THEN 'unknown'
         ELSE json_extract_string(v, '$.region') END AS region
  FROM v
),
ad AS (
  SELECT CAST(datetime AS DATE) AS day, body,
    row_number() OVER (PARTITION BY CAST(datetime AS DATE) ORDER BY datetime DESC, body DESC) AS rn
  FROM feed_documents WHERE feed = 'architectures'
),
ak AS (SELECT day, body, unnest(json_keys(body)) AS key FROM ad WHERE rn = 1),
av AS (SELECT day, key, json_extract(body, '$."' || key || '"') AS v FROM ak),
arch AS (
  SELECT day, key AS queue,
    CASE WHEN coalesce(json_extract_string(v, '$.architectures[0].arch[0]'), '') = '' THEN 'unknown'
         ELSE json_extract_string(v, '$.architectures[0].arch[0]') END AS arch,
    CASE WHEN coalesce(json_extract_string(v, '$.architectures[0].instr[0]'), '') = '' THEN 'unknown'
         ELSE json_extract_string(v, '$.architectures[0].instr[0]') END AS instr,
    CASE WHEN coalesce(json_extract_string(v, '$.architectures[0].type'), '') = '' THEN 'unknown'
         ELSE json_extract_string(v, '$.architectures[0].type') END AS type
  FROM av
),
wc AS (
  SELECT w.*, c.day AS cat_day, c.site, c.cloud, c.tier_level, c.transferring_limit, c.status, c.state,
    c.cric_resource_type, c.nodes, c.corepower, c.corecount, c.region
  FROM w ASOF LEFT JOIN cat c ON w.computingsite = c.queue AND CAST(w.start_time AS DATE) >= c.day
)
SELECT wc.* EXCLUDE (cat_day),
  CASE WHEN wc.cat_day IS NOT NULL THEN a.arch END AS arch,
  CASE WHEN wc.cat_day IS NOT NULL THEN a.instr END AS instr,
  CASE WHEN wc.cat_day IS NOT NULL THEN a.type END AS type
FROM wc ASOF LEFT JOIN arch a ON wc.computingsite = a.queue AND CAST(wc.start_time AS DATE) >= a.day
