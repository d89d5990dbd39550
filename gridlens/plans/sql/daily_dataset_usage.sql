-- Daily analysis-task usage of derived datasets: day D holds the tasks created the day before.
WITH pi AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY datasetid) AS rn
                 FROM task_datasets WHERE type = 'input' AND masterid IS NULL) WHERE rn = 1
),
usage AS (
  SELECT DISTINCT ON (t.jeditaskid, d.datasetname)
    CAST(t.creationdate AS DATE) + 1 AS datetime, t.jeditaskid, d.datasetname, t.creationdate, t.gshare, t.username,
    nullif(CASE WHEN contains(d.datasetname, ':') THEN regexp_extract(d.datasetname, '^(.*):', 1) END, '') AS input_project, nullif(string_split(regexp_extract(d.datasetname, '([^:]*)$', 1), '.')[2], '') AS n_dataset, nullif(string_split(regexp_extract(d.datasetname, '([^:]*)$', 1), '.')[3], '') AS process_desc,
    nullif(string_split(regexp_extract(d.datasetname, '([^:]*)$', 1), '.')[4], '') AS prod_step, nullif(string_split(string_split(regexp_extract(d.datasetname, '([^:]*)$', 1), '.')[5], '_')[1], '') AS input_format_short,
    nullif(string_split(nullif(regexp_replace(string_split(regexp_extract(d.datasetname, '([^:]*)$', 1), '.')[5], '[0-9]', '', 'g'), ''), '_')[2], '') AS input_format_desc, nullif(CASE WHEN contains(regexp_extract(d.datasetname, '([^.]*)$', 1), '_tid') THEN regexp_extract(regexp_extract(d.datasetname, '([^.]*)$', 1), '^(.*)_tid', 1) END, '') AS process_tags, nullif(regexp_extract(d.datasetname, '.*_(tid.*)$', 1), '') AS tid
  FROM tasks t JOIN pi d ON t.jeditaskid = d.jeditaskid
  WHERE t.tasktype = 'anal' AND t.status NOT IN ('failed','aborted','broken','aborting','tobroken','toretry')
    AND (d.datasetname LIKE 'mc%' OR d.datasetname LIKE 'data%') AND contains(d.datasetname, '.DAOD')
)
SELECT datetime, jeditaskid, datasetname, creationdate, gshare, username, input_project, n_dataset, process_desc,
  prod_step, input_format_short, input_format_desc, process_tags, tid
FROM usage
