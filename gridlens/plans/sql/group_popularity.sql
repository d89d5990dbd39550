-- Distinct analysis tasks and datasets per share, user, format and project in the week before D.
WITH pi AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY datasetid) AS rn
                 FROM task_datasets WHERE type = 'input' AND masterid IS NULL) WHERE rn = 1
),
h AS (SELECT CAST(CAST(max(creationdate) AS DATE) + 1 AS TIMESTAMPTZ) AS d FROM tasks),
x AS (
  SELECT t.jeditaskid, d.datasetname, t.gshare, t.username, nullif(string_split(nullif(regexp_replace(string_split(regexp_extract(d.datasetname, '([^:]*)$', 1), '.')[5], '[0-9]', '', 'g'), ''), '_')[1], '') AS input_format_short,
    nullif(string_split(nullif(regexp_replace(string_split(regexp_extract(d.datasetname, '([^:]*)$', 1), '.')[5], '[0-9]', '', 'g'), ''), '_')[2], '') AS input_format_desc, nullif(CASE WHEN contains(d.datasetname, ':') THEN regexp_extract(d.datasetname, '^(.*):', 1) END, '') AS input_project
  FROM tasks t JOIN pi d ON t.jeditaskid = d.jeditaskid, h
  WHERE t.tasktype = 'anal' AND t.status NOT IN ('failed','aborted','broken','aborting','tobroken','toretry')
    AND t.creationdate >= h.d - INTERVAL 7 DAY AND t.creationdate < h.d
    AND t.username NOT IN ('artprod', 'gangarbt') AND NOT starts_with(t.processingtype, 'gangarobot')
    AND (d.datasetname LIKE 'mc%' OR d.datasetname LIKE 'data%')
)
SELECT CAST((SELECT d FROM h) AS DATE) AS datetime, gshare, username, input_format_short, input_format_desc, input_project,
  count(DISTINCT jeditaskid) AS n_tasks, count(DISTINCT datasetname) AS n_datasets
FROM x GROUP BY gshare, username, input_format_short, input_format_desc, input_project
