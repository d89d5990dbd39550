-- Per running row of finished long-archive user jobs on clean physics datasets: times,
-- files and bytes read, and the share of the dataset's files read.
WITH a AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY pandaid ORDER BY pandaid) AS rn,
      max(coalesce(inputfilebytes, 0)) OVER (PARTITION BY pandaid) AS own
    FROM jobs WHERE store = 'archive') WHERE rn = 1
),
j AS (
  SELECT * FROM a
  WHERE jobstatus = 'finished' AND prodsourcelabel = 'user'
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
    sum(CASE WHEN p + CASE WHEN p = 1 THEN 0 ELSE s0 END > 0 THEN fsize ELSE 0 END) AS n_bytes,
    sum(p) AS primary_files
  FROM c GROUP BY pandaid
),
k AS (
  SELECT DISTINCT pandaid, modificationtime, jobstatus, prodsourcelabel, computingsite FROM job_status_log
  WHERE pandaid IN (SELECT pandaid FROM j)
    AND jobstatus IN ('activated', 'running', 'transferring', 'merging', 'finished')
),
w AS (
  SELECT pandaid, computingsite, jobstatus, modificationtime,
    lag(modificationtime) OVER o AS prev, lead(modificationtime) OVER o AS nxt
  FROM k WINDOW o AS (PARTITION BY pandaid ORDER BY modificationtime,
    CASE jobstatus WHEN 'activated' THEN 6 WHEN 'running' THEN 9 WHEN 'merging' THEN 11
      WHEN 'transferring' THEN 12 ELSE 13 END,
    computingsite, prodsourcelabel NULLS FIRST)
),
rr AS (
  SELECT pandaid, computingsite AS log_queue, modificationtime AS running_time,
    CAST(epoch(modificationtime) - epoch(prev) AS BIGINT) AS queue_time,
    CAST(epoch(nxt) - epoch(modificationtime) AS BIGINT) AS running_seconds
  FROM w WHERE jobstatus = 'running'
),
ds AS (
  SELECT jeditaskid, datasetname, max(nfiles) AS dataset_files FROM (
    SELECT *, row_number() OVER (PARTITION BY datasetid ORDER BY jeditaskid) AS rn
    FROM task_datasets WHERE type = 'input') WHERE rn = 1
  GROUP BY jeditaskid, datasetname
)
SELECT j.pandaid, j.jeditaskid, rr.log_queue, j.computingsite, j.cloud, j.gshare, j.produsername,
  j.proddblock, j.inputfiletype, j.inputfileproject, j.creationtime, j.starttime, j.endtime,
  j.modificationtime, rr.running_time, rr.queue_time, rr.running_seconds,
  CAST(epoch(j.modificationtime) - epoch(j.endtime) AS BIGINT) AS postprocessing_time,
  CAST(coalesce(v.n_files, 0) AS BIGINT) AS files_read,
  CAST(coalesce(CASE WHEN j.own > 0 THEN j.own ELSE v.n_bytes END, 0) AS BIGINT) AS bytes_read,
  ds.dataset_files,
  CASE WHEN ds.dataset_files > 0 THEN
    ((2 * v.primary_files * 100 * 100 + ds.dataset_files) // (2 * ds.dataset_files)) / 100.0 END AS percent_processed
FROM j JOIN rr ON rr.pandaid = j.pandaid
LEFT JOIN v ON v.pandaid = j.pandaid
LEFT JOIN ds ON ds.jeditaskid = j.jeditaskid AND ds.datasetname = j.proddblock
