-- Per attempt of done human analysis tasks with a clean physics input and a ready row in
-- attempt 0: log rows (to the task's next row) placed in every attempt they fall in.
WITH inp AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY datasetid ORDER BY jeditaskid) AS rn
    FROM task_datasets WHERE type = 'input' AND masterid IS NULL) WHERE rn = 1
    AND (datasetname LIKE 'mc%' OR datasetname LIKE 'data%')
    AND datasetname NOT LIKE '%debug%' AND datasetname NOT LIKE '%scout%'
    AND datasetname NOT LIKE '%hlt%' AND datasetname NOT LIKE '%calibration%'
),
tk AS (
  SELECT * FROM tasks
  WHERE status = 'done' AND tasktype = 'anal' AND gshare <> 'Test'
    AND username NOT IN ('artprod', 'gangarbt') AND NOT starts_with(processingtype, 'gangarobot')
    AND jeditaskid IN (SELECT jeditaskid FROM inp)
    AND jeditaskid IN (SELECT jeditaskid FROM task_status_log WHERE status = 'ready' AND attemptnr = 0)
),
r AS (
  SELECT jeditaskid, modificationtime, status,
    CAST(epoch(lead(modificationtime) OVER (PARTITION BY jeditaskid ORDER BY modificationtime, status,
      attemptnr NULLS FIRST)) - epoch(modificationtime) AS BIGINT) AS seconds
  FROM (SELECT DISTINCT jeditaskid, modificationtime, status, attemptnr FROM task_status_log
        WHERE jeditaskid IN (SELECT jeditaskid FROM tk))
),
per AS (
  SELECT a.jeditaskid, a.attemptnr, a.starttime AS attempt_start, a.endtime AS attempt_end, a.endstatus,
    min(r.modificationtime) FILTER (WHERE r.status = 'defined') AS defined_first,
    min(r.modificationtime) FILTER (WHERE r.status = 'ready') AS ready_first,
    min(r.modificationtime) FILTER (WHERE r.status = 'scouting') AS scouting_first,
    min(r.modificationtime) FILTER (WHERE r.status = 'running') AS running_first,
    min(r.modificationtime) FILTER (WHERE r.status = 'finished') AS finished_first,
    CAST(coalesce(sum(r.seconds) FILTER (WHERE r.status = 'defined'), 0) AS BIGINT) AS defined_seconds,
    CAST(coalesce(sum(r.seconds) FILTER (WHERE r.status = 'ready'), 0) AS BIGINT) AS ready_seconds,
    CAST(coalesce(sum(r.seconds) FILTER (WHERE r.status = 'scouting'), 0) AS BIGINT) AS scouting_seconds,
    CAST(coalesce(sum(r.seconds) FILTER (WHERE r.status = 'running'), 0) AS BIGINT) AS running_seconds,
    CAST(coalesce(sum(r.seconds) FILTER (WHERE r.status = 'pending'), 0) AS BIGINT) AS pending_seconds,
    CAST(coalesce(sum(r.seconds) FILTER (WHERE r.status = 'throttled'), 0) AS BIGINT) AS throttled_seconds,
    CAST(coalesce(sum(r.seconds) FILTER (WHERE r.status = 'exhausted'), 0) AS BIGINT) AS exhausted_seconds,
    CAST(coalesce(sum(r.seconds) FILTER (WHERE r.status = 'finished'), 0) AS BIGINT) AS finished_seconds,
    CAST(coalesce(sum(r.seconds) FILTER (WHERE r.status = 'failed'), 0) AS BIGINT) AS failed_seconds,
    CAST(coalesce(sum(r.seconds) FILTER (WHERE r.status = 'done'), 0) AS BIGINT) AS done_seconds,
    CAST(coalesce(sum(r.seconds) FILTER (WHERE r.status = 'broken'), 0) AS BIGINT) AS broken_seconds,
    CAST(coalesce(sum(r.seconds) FILTER (WHERE r.status = 'aborted'), 0) AS BIGINT) AS aborted_seconds
  FROM r JOIN task_attempts a ON a.jeditaskid = r.jeditaskid
   AND r.modificationtime >= a.starttime AND r.modificationtime <= a.endtime + INTERVAL 1 SECOND
  GROUP BY a.jeditaskid, a.attemptnr, a.starttime, a.endtime, a.endstatus
),
done AS (
  SELECT jeditaskid, sum(nfiles) AS input_files, sum(nevents) AS input_events,
    count(DISTINCT datasetid) AS input_datasets
  FROM inp WHERE status = 'done' GROUP BY jeditaskid
)
SELECT p.jeditaskid, p.attemptnr, t.username, t.gshare, t.workinggroup, t.processingtype, t.creationdate,
  t.starttime AS task_start, t.endtime AS task_end, p.attempt_start, p.attempt_end, p.endstatus,
  CAST(epoch(p.attempt_end) - epoch(p.attempt_start) AS BIGINT) AS total_time,
  p.defined_first, p.ready_first, p.scouting_first, p.running_first, p.finished_first,
  p.defined_seconds, p.ready_seconds, p.scouting_seconds, p.running_seconds, p.pending_seconds, p.throttled_seconds, p.exhausted_seconds,
  CAST(epoch(p.running_first) - epoch(p.ready_first) AS BIGINT) AS waiting_time,
  CAST(coalesce(CASE WHEN p.finished_seconds > 0 THEN p.finished_seconds END, CASE WHEN p.failed_seconds > 0 THEN p.failed_seconds END, CASE WHEN p.done_seconds > 0 THEN p.done_seconds END, CASE WHEN p.broken_seconds > 0 THEN p.broken_seconds END, CASE WHEN p.aborted_seconds > 0 THEN p.aborted_seconds END, 0) AS BIGINT)
    AS time_before_next_attempt,
  CAST(coalesce(d.input_files, 0) AS BIGINT) AS input_files, CAST(coalesce(d.input_events, 0) AS BIGINT) AS input_events,
  CAST(coalesce(d.input_datasets, 0) AS BIGINT) AS input_datasets
FROM per p JOIN tk t ON t.jeditaskid = p.jeditaskid LEFT JOIN done d ON d.jeditaskid = p.jeditaskid
