-- Finished user tasks of the 90 days before the end of the task records, greatest input and output names.
WITH h AS (SELECT date_trunc('hour', max(modificationtime)) + INTERVAL 1 HOUR AS at FROM tasks),
t AS (
  SELECT t.* FROM tasks t, h
  WHERE status = 'finished' AND prodsourcelabel = 'user'
    AND modificationtime >= h.at - INTERVAL 90 DAY AND modificationtime < h.at
),
n AS (
  SELECT jeditaskid,
    max(CASE WHEN type = 'input' THEN regexp_extract(datasetname, '([^:]*)$', 1) END) AS i,
    max(CASE WHEN type = 'output' THEN datasetname END) AS o
  FROM task_datasets GROUP BY jeditaskid
)
SELECT t.jeditaskid, workinggroup, username, parent_tid, coalesce(i, 'NO_INPUT') AS input_name,
  coalesce(o, 'NO_OUTPUT') AS output_name
FROM t LEFT JOIN n ON t.jeditaskid = n.jeditaskid
WHERE coalesce(i, 'NO_INPUT') LIKE '%'
