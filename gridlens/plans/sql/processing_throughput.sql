-- Daily processing throughput of finished long-archive user analysis jobs per queue,
-- cloud, project and file type (digits of the format as dashes).
WITH a AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY pandaid ORDER BY pandaid) AS rn,
      max(coalesce(inputfilebytes, 0)) OVER (PARTITION BY pandaid) AS own
    FROM jobs WHERE store = 'archive') WHERE rn = 1
),
j AS (
  SELECT *,
    CASE WHEN contains(proddblock, ':') THEN nullif(regexp_extract(proddblock, '^(.*):', 1), '') END AS input_project,
    nullif(trim(regexp_replace(split_part(regexp_extract(proddblock, '([^:]*)$', 1), '.', 5), '[0-9]', '-', 'g'), '-'), '')
      AS input_format
  FROM a
  WHERE jobstatus = 'finished' AND prodsourcelabel = 'user' AND gshare = 'User Analysis'
    AND (proddblock LIKE 'mc%' OR proddblock LIKE 'data%')
    AND proddblock NOT LIKE '%debug%' AND proddblock NOT LIKE '%scout%'
    AND proddblock NOT LIKE '%hlt%' AND proddblock NOT LIKE '%calibration%'
),
f AS (SELECT DISTINCT pandaid, fileid, fsize, dataset, proddblock AS fb FROM files WHERE type = 'input'),
c AS (
  SELECT f.pandaid, f.fileid, max(coalesce(f.fsize, 0)) AS fsize,
    max(CASE WHEN f.dataset = j.proddblock THEN 1 ELSE 0 END) AS p,
    max(CASE WHEN (f.dataset = j.proddblock) IS NOT TRUE AND f.fb IS NOT NULL THEN 1 ELSE 0 END) AS s0
  FROM f JOIN j ON f.pandaid = j.pandaid
  GROUP BY f.pandaid, f.fileid
),
v AS (
  SELECT pandaid, sum(p + CASE WHEN p = 1 THEN 0 ELSE s0 END) AS n_files,
    sum(CASE WHEN p + CASE WHEN p = 1 THEN 0 ELSE s0 END > 0 THEN fsize ELSE 0 END) AS n_bytes
  FROM c GROUP BY pandaid
),
k AS (
  SELECT DISTINCT pandaid, modificationtime, jobstatus, prodsourcelabel, computingsite FROM job_status_log
  WHERE pandaid IN (SELECT pandaid FROM j)
    AND jobstatus IN ('activated', 'running', 'transferring', 'merging', 'finished')
),
w AS (
  SELECT pandaid, jobstatus, modificationtime,
    lag(modificationtime) OVER o AS prev, lead(modificationtime) OVER o AS nxt
  FROM k WINDOW o AS (PARTITION BY pandaid ORDER BY modificationtime,
    CASE jobstatus WHEN 'activated' THEN 6 WHEN 'running' THEN 9 WHEN 'merging' THEN 11
      WHEN 'transferring' THEN 12 ELSE 13 END,
    computingsite, prodsourcelabel NULLS FIRST)
),
rr AS (
  SELECT pandaid, CAST(modificationtime AS DATE) AS day,
    CAST(epoch(modificationtime) - epoch(prev) AS BIGINT) AS queue_time,
    CAST(epoch(nxt) - epoch(modificationtime) AS BIGINT) AS running_seconds,
    row_number() OVER (PARTITION BY pandaid ORDER BY modificationtime DESC) = 1 AS is_last
  FROM w WHERE jobstatus = 'running'
),
x AS (
  SELECT rr.day, j.computingsite, j.cloud, j.input_project, j.input_format, j.proddblock, j.pandaid,
    v.n_files, CASE WHEN v.pandaid IS NOT NULL AND j.own <= 0 THEN v.n_bytes ELSE j.own END AS b,
    rr.queue_time, CAST(epoch(j.modificationtime) - epoch(j.endtime) AS BIGINT) AS post,
    rr.running_seconds, rr.is_last
  FROM j JOIN rr ON rr.pandaid = j.pandaid LEFT JOIN v ON v.pandaid = j.pandaid
)
SELECT day, computingsite, cloud, input_project, input_format,
  count(DISTINCT proddblock) AS datasets, count(DISTINCT pandaid) AS jobs,
  CAST(sum(n_files) FILTER (is_last) AS BIGINT) AS files, CAST(sum(b) FILTER (is_last) AS BIGINT) AS bytes,
  CASE WHEN count(queue_time) > 0 THEN CAST((2 * sum(queue_time) + count(queue_time)) // (2 * count(queue_time)) AS DOUBLE) END
    AS avg_queue_time,
  CASE WHEN count(post) > 0 THEN CAST((2 * sum(post) + count(post)) // (2 * count(post)) AS DOUBLE) END
    AS avg_postprocessing_time,
  round(avg(CASE WHEN running_seconds <> 0 THEN b::DOUBLE / running_seconds END)::DECIMAL(38, 12), 2)::DOUBLE
    AS avg_read_rate
FROM x GROUP BY day, computingsite, cloud, input_project, input_format
