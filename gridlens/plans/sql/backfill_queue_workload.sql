-- The stored table after loading the whole log's hourly workload and backfilling its last days
-- holds exactly the hourly workload of every hour.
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
  SELECT h.s, iv.pandaid, iv.computingsite, iv.prodsourcelabel, iv.phase, iv.is_end,
    greatest(iv.modificationtime, h.s) AS cs,
    CASE WHEN iv.is_end THEN greatest(iv.modificationtime, h.s)
         ELSE least(coalesce(iv.next_time, h.s + INTERVAL 1 HOUR), h.s + INTERVAL 1 HOUR) END AS ce
  FROM iv JOIN hours h
    ON iv.modificationtime >= h.s - INTERVAL 4 DAY AND iv.modificationtime < h.s + INTERVAL 1 HOUR
  WHERE (iv.is_end AND iv.modificationtime >= h.s)
     OR (NOT iv.is_end AND (iv.modificationtime >= h.s OR iv.next_time >= h.s OR iv.next_time IS NULL))
),
spans AS (
  SELECT s, pandaid, computingsite, prodsourcelabel, phase,
    CASE WHEN bool_or(is_end) THEN 0 ELSE CAST(epoch(max(ce)) - epoch(min(cs)) AS BIGINT) END AS d
  FROM seen GROUP BY ALL
),
ranked AS (
  SELECT pandaid, resource_type, actualcorecount,
    max(coalesce(inputfilebytes, 0)) OVER (PARTITION BY pandaid) AS bytes,
    row_number() OVER (PARTITION BY pandaid ORDER BY
      CASE store WHEN 'recent' THEN 1 WHEN 'archive' THEN 2 WHEN 'active' THEN 3 WHEN 'waiting' THEN 4
        WHEN 'defined' THEN 5 ELSE 6 END) AS rn
  FROM jobs
),
x AS (
  SELECT p.*, r.resource_type, r.actualcorecount, coalesce(r.bytes, 0) AS bytes
  FROM spans p LEFT JOIN ranked r ON r.pandaid = p.pandaid AND r.rn = 1
),
w AS (
  SELECT s AS start_time, s + INTERVAL 1 HOUR AS end_time, computingsite, prodsourcelabel, resource_type,
    count(*) FILTER (WHERE phase = 'running') AS running_jobs,
    CAST(coalesce(sum(actualcorecount) FILTER (WHERE phase = 'running'), 0) AS BIGINT) AS running_slots,
    coalesce(CAST((2 * sum(d) FILTER (WHERE phase = 'waiting') + count(*) FILTER (WHERE phase = 'waiting'))
      // (2 * count(*) FILTER (WHERE phase = 'waiting')) AS DOUBLE), 0.0) AS avg_waiting_duration,
    coalesce(round(median(d) FILTER (WHERE phase = 'waiting')), 0.0) AS median_waiting_duration,
    coalesce(CAST((2 * sum(d) FILTER (WHERE phase = 'running') + count(*) FILTER (WHERE phase = 'running'))
      // (2 * count(*) FILTER (WHERE phase = 'running')) AS DOUBLE), 0.0) AS avg_running_duration,
    coalesce(round(median(d) FILTER (WHERE phase = 'running')), 0.0) AS median_running_duration,
    coalesce(CAST((2 * sum(d) FILTER (WHERE phase = 'finalizing') + count(*) FILTER (WHERE phase = 'finalizing'))
      // (2 * count(*) FILTER (WHERE phase = 'finalizing')) AS DOUBLE), 0.0) AS avg_finalizing_duration,
    coalesce(round(median(d) FILTER (WHERE phase = 'finalizing')), 0.0) AS median_finalizing_duration,
    count(*) FILTER (WHERE phase = 'waiting') AS waiting_jobs,
    count(*) FILTER (WHERE phase = 'finalizing') AS finalizing_jobs,
    count(*) FILTER (WHERE phase = 'finished') AS finished_jobs,
    count(*) FILTER (WHERE phase = 'failed') AS failed_jobs,
    count(*) FILTER (WHERE phase = 'closed') AS closed_jobs,
    count(*) FILTER (WHERE phase = 'cancelled') AS cancelled_jobs,
    count(*) FILTER (WHERE phase IN ('failed', 'closed', 'cancelled')) AS not_completed_jobs,
    CAST(coalesce(sum(bytes) FILTER (WHERE phase = 'waiting'), 0) AS BIGINT) AS waiting_input_volume,
    CAST(coalesce(sum(bytes) FILTER (WHERE phase = 'running'), 0) AS BIGINT) AS running_input_volume,
    CAST(coalesce(sum(bytes) FILTER (WHERE phase = 'finalizing'), 0) AS BIGINT) AS finalizing_input_volume,
    CAST(coalesce(sum(bytes) FILTER (WHERE phase = 'finished'), 0) AS BIGINT) AS finished_input_volume,
    CAST(coalesce(sum(bytes) FILTER (WHERE phase = 'failed'), 0) AS BIGINT) AS failed_input_volume,
    CAST(coalesce(sum(bytes) FILTER (WHERE phase = 'closed'), 0) AS BIGINT) AS closed_input_volume,
    CAST(coalesce(sum(bytes) FILTER (WHERE phase = 'cancelled'), 0) AS BIGINT) AS cancelled_input_volume
  FROM x GROUP BY s, computingsite, prodsourcelabel, resource_type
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
)
SELECT w.*, c.site, c.cloud, c.tier_level, c.transferring_limit, c.status, c.state, c.cric_resource_type, c.nodes,
  c.corepower, c.corecount, c.region
FROM w ASOF LEFT JOIN cat c ON w.computingsite = c.queue AND CAST(w.start_time AS DATE) >= c.day
