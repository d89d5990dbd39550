-- Per dataset, day and queue: analysis tasks and jobs and mean seconds around running rows.
WITH t AS (
  SELECT jeditaskid, CAST(modificationtime AS DATE) AS day FROM tasks
  WHERE tasktype = 'anal' AND status IN ('finished', 'done', 'failed') AND endtime IS NOT NULL
),
d AS (
  SELECT jeditaskid, datasetname FROM (
    SELECT *, row_number() OVER (PARTITION BY datasetid ORDER BY jeditaskid) AS rn
    FROM task_datasets WHERE type = 'input' AND masterid IS NULL) WHERE rn = 1
),
ti AS (
  SELECT DISTINCT t.jeditaskid, d.datasetname, t.day FROM t JOIN d ON d.jeditaskid = t.jeditaskid
  WHERE (d.datasetname LIKE 'mc%' OR d.datasetname LIKE 'data%') AND d.datasetname LIKE '%.DAOD%'
    AND d.datasetname NOT LIKE '%debug%' AND d.datasetname NOT LIKE '%scout%'
    AND d.datasetname NOT LIKE '%hlt%' AND d.datasetname NOT LIKE '%calibration%'
),
j AS (
  SELECT pandaid, jeditaskid, proddblock FROM (
    SELECT *, row_number() OVER (PARTITION BY pandaid ORDER BY CASE store WHEN 'recent' THEN 1 WHEN 'archive' THEN 2
      WHEN 'active' THEN 3 WHEN 'waiting' THEN 4 WHEN 'defined' THEN 5 ELSE 6 END) AS rn FROM jobs) WHERE rn = 1
),
tj AS (SELECT ti.jeditaskid, ti.datasetname, ti.day, j.pandaid FROM ti JOIN j
       ON j.jeditaskid = ti.jeditaskid AND j.proddblock = ti.datasetname),
k AS (
  SELECT DISTINCT pandaid, modificationtime, jobstatus, prodsourcelabel, computingsite FROM job_status_log
  WHERE pandaid IN (SELECT pandaid FROM tj) AND jobstatus IN ('activated', 'running', 'finished', 'failed')
),
w AS (
  SELECT pandaid, computingsite, jobstatus, modificationtime,
    lag(modificationtime) OVER o AS prev, lead(modificationtime) OVER o AS nxt
  FROM k WINDOW o AS (PARTITION BY pandaid ORDER BY modificationtime,
    CASE jobstatus WHEN 'activated' THEN 6 WHEN 'running' THEN 9 WHEN 'finished' THEN 13 ELSE 14 END,
    computingsite, prodsourcelabel NULLS FIRST)
),
rr AS (
  SELECT pandaid, computingsite AS log_queue,
    CAST(epoch(modificationtime) - epoch(prev) AS BIGINT) AS qt,
    CAST(epoch(nxt) - epoch(modificationtime) AS BIGINT) AS rt
  FROM w WHERE jobstatus = 'running'
)
SELECT tj.datasetname, tj.day, rr.log_queue AS computingsite,
  count(DISTINCT tj.jeditaskid) AS tasks, count(DISTINCT tj.pandaid) AS jobs,
  CASE WHEN count(qt) > 0 THEN CAST((2 * sum(qt) + count(qt)) // (2 * count(qt)) AS DOUBLE) END AS avg_seconds_before_running,
  CASE WHEN count(rt) > 0 THEN CAST((2 * sum(rt) + count(rt)) // (2 * count(rt)) AS DOUBLE) END AS avg_seconds_after_running
FROM tj JOIN rr ON rr.pandaid = tj.pandaid
GROUP BY tj.datasetname, tj.day, rr.log_queue
