-- Per ended analysis task (created within 100 days), clean physics input, logged attempt, queue
-- and job state: archived jobs of the task on that dataset that read input files, placed in the
-- attempts they fall in, with job, time, file and byte totals and attempt timings.
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY datasetid ORDER BY jeditaskid) AS rn
    FROM task_datasets WHERE type = 'input' AND masterid IS NULL) WHERE rn = 1
    AND (datasetname LIKE 'mc%' OR datasetname LIKE 'data%')
    AND datasetname NOT LIKE '%debug%' AND datasetname NOT LIKE '%scout%'
    AND datasetname NOT LIKE '%hlt%' AND datasetname NOT LIKE '%calibration%'
),
ti AS (
  SELECT DISTINCT t.jeditaskid, d.datasetname, t.username, t.gshare FROM tasks t JOIN d ON d.jeditaskid = t.jeditaskid
  WHERE t.tasktype = 'anal' AND t.status IN ('finished', 'failed', 'done', 'broken', 'aborted') AND t.creationdate >= t.modificationtime - INTERVAL 100 DAY
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pandaid ORDER BY CASE store WHEN 'recent' THEN 1 ELSE 2 END) AS rn,
    max(coalesce(inputfilebytes, 0)) OVER (PARTITION BY pandaid) AS own
  FROM jobs WHERE store IN ('recent', 'archive') AND jeditaskid IN (SELECT jeditaskid FROM ti)
),
j AS (SELECT * FROM ranked WHERE rn = 1),
f AS (SELECT DISTINCT pandaid, fileid, fsize, dataset, proddblock AS fb FROM files WHERE type = 'input'),
c AS (
  SELECT f.pandaid, f.fileid, max(coalesce(f.fsize, 0)) AS fsize,
    max(CASE WHEN f.dataset = j.proddblock THEN 1 ELSE 0 END) AS p,
    max(CASE WHEN (f.dataset = j.proddblock) IS NOT TRUE AND f.fb IS NOT NULL THEN 1 ELSE 0 END) AS s0,
    max(j.own) AS own
  FROM f JOIN j ON f.pandaid = j.pandaid GROUP BY f.pandaid, f.fileid
),
c2 AS (SELECT *, CASE WHEN p = 1 THEN 0 ELSE s0 END AS s FROM c),
v AS (
  SELECT pandaid, sum(p + s) AS n_files,
    CASE WHEN max(own) > 0 THEN max(own) ELSE sum(CASE WHEN p + s > 0 THEN fsize ELSE 0 END) END AS input_bytes,
    sum(CASE WHEN p = 1 THEN fsize ELSE 0 END) AS primary_bytes,
    sum(CASE WHEN s = 1 THEN fsize ELSE 0 END) AS secondary_bytes
  FROM c2 GROUP BY pandaid
),
jv AS (
  SELECT j.pandaid, j.jeditaskid, j.proddblock AS datasetname, j.computingsite, j.jobstatus, j.creationtime,
    j.starttime, j.endtime, j.cpuconsumptiontime, v.n_files, v.input_bytes, v.primary_bytes, v.secondary_bytes
  FROM j JOIN v ON v.pandaid = j.pandaid WHERE v.n_files > 0
),
tl AS (
  SELECT DISTINCT jeditaskid, attemptnr, status, modificationtime FROM task_status_log
  WHERE jeditaskid IN (SELECT jeditaskid FROM ti)
),
ends AS (
  SELECT jeditaskid, attemptnr, modificationtime, count(DISTINCT status) AS k, min(status) AS st
  FROM tl WHERE status IN ('finished', 'failed', 'done', 'broken', 'aborted') GROUP BY jeditaskid, attemptnr, modificationtime
),
latest AS (
  SELECT jeditaskid, attemptnr, arg_max(CASE WHEN k > 1 THEN 'not completed' ELSE st END, modificationtime) AS st
  FROM ends GROUP BY jeditaskid, attemptnr
),
att AS (
  SELECT a.jeditaskid, a.attemptnr, a.attempt_start, a.attempt_finish, coalesce(l.st, 'not completed') AS attempt_status,
    r.first_ready
  FROM (SELECT jeditaskid, attemptnr, min(modificationtime) AS attempt_start,
          max(modificationtime) FILTER (WHERE status IN ('finished', 'failed', 'done', 'broken', 'aborted')) AS attempt_finish
        FROM tl GROUP BY jeditaskid, attemptnr) a
  LEFT JOIN latest l ON l.jeditaskid = a.jeditaskid AND l.attemptnr IS NOT DISTINCT FROM a.attemptnr
  LEFT JOIN (SELECT jeditaskid, min(modificationtime) AS first_ready FROM tl WHERE status = 'ready'
             GROUP BY jeditaskid) r ON r.jeditaskid = a.jeditaskid
),
x AS (
  SELECT ti.username, ti.gshare, jv.*, att.attemptnr, att.attempt_start, att.attempt_finish, att.attempt_status
  FROM ti JOIN jv ON jv.jeditaskid = ti.jeditaskid AND jv.datasetname = ti.datasetname
  JOIN att ON att.jeditaskid = ti.jeditaskid
  WHERE (jv.starttime >= att.attempt_start OR jv.creationtime >= att.first_ready) AND jv.endtime <= att.attempt_finish
),
g AS (
  SELECT jeditaskid, datasetname, attemptnr, computingsite, jobstatus, username, gshare, attempt_start,
    attempt_finish, attempt_status,
    count(DISTINCT pandaid) AS jobs, min(starttime) AS first_start, max(endtime) AS last_end,
    CAST(sum(epoch(endtime) - epoch(starttime)) AS BIGINT) AS wall_time,
    CAST(sum(cpuconsumptiontime) AS BIGINT) AS cpu_time, CAST(sum(n_files) AS BIGINT) AS files,
    CAST(sum(input_bytes) AS BIGINT) AS bytes, CAST(sum(primary_bytes) AS BIGINT) AS primary_bytes,
    CAST(sum(secondary_bytes) AS BIGINT) AS secondary_bytes
  FROM x GROUP BY ALL
)
SELECT g.*, CAST(epoch(last_end) - epoch(first_start) AS BIGINT) AS jobs_span,
  CAST(epoch(attempt_finish) - epoch(attempt_start) AS BIGINT) AS attempt_duration,
  CASE WHEN contains(datasetname, ':') THEN nullif(regexp_extract(datasetname, '^(.*):', 1), '') END AS input_project,
  nullif(string_split(regexp_extract(datasetname, '([^:]*)$', 1), '.')[4], '') AS prod_step,
  nullif(trim(regexp_replace(string_split(regexp_extract(datasetname, '([^:]*)$', 1), '.')[5], '[0-9]', '-', 'g'), '-'), '') AS input_format,
  nullif(string_split(nullif(trim(regexp_replace(string_split(regexp_extract(datasetname, '([^:]*)$', 1), '.')[5], '[0-9]', '-', 'g'), '-'), ''), '_')[1], '') AS input_format_short,
  nullif(string_split(nullif(trim(regexp_replace(string_split(regexp_extract(datasetname, '([^:]*)$', 1), '.')[5], '[0-9]', '-', 'g'), '-'), ''), '_')[2], '') AS input_format_desc
FROM g
