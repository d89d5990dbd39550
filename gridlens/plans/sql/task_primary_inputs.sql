-- Human analysis tasks with their clean physics primary inputs, one row per dataset id.
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY datasetid) AS rn
    FROM task_datasets WHERE type = 'input' AND masterid IS NULL
  ) WHERE rn = 1
)
SELECT t.jeditaskid, d.datasetid, d.datasetname, t.username, t.gshare, t.status, t.creationdate, t.modificationtime
FROM tasks t JOIN d ON t.jeditaskid = d.jeditaskid
WHERE t.tasktype = 'anal'
  AND (d.datasetname LIKE 'mc%' OR d.datasetname LIKE 'data%')
  AND NOT (contains(d.datasetname, 'debug') OR contains(d.datasetname, 'scout')
           OR contains(d.datasetname, 'hlt') OR contains(d.datasetname, 'calibration'))
  AND t.username NOT IN ('artprod', 'gangarbt') AND NOT starts_with(t.processingtype, 'gangarobot')
