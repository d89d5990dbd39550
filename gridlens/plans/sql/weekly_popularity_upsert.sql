-- The newest usage week merged into the lifetime table of the weeks before: counts add, start stays.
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
),
w AS (SELECT CAST(date_trunc('week', max(datetime)) AS DATE) AS w FROM usage),
stored AS (SELECT datasetname, max(input_format_short) AS input_format_short, max(input_format_desc) AS input_format_desc,
    max(input_project) AS input_project, max(prod_step) AS prod_step, max(process_desc) AS process_desc,
    max(n_dataset) AS n_dataset, max(tid) AS tid, max(process_tags) AS process_tags,
    count(DISTINCT jeditaskid) AS n_tasks, min(datetime) AS start_usage, max(datetime) AS end_usage FROM usage, w WHERE datetime < w.w GROUP BY datasetname),
delta AS (SELECT datasetname, max(input_format_short) AS input_format_short, max(input_format_desc) AS input_format_desc,
    max(input_project) AS input_project, max(prod_step) AS prod_step, max(process_desc) AS process_desc,
    max(n_dataset) AS n_dataset, max(tid) AS tid, max(process_tags) AS process_tags,
    count(DISTINCT jeditaskid) AS n_tasks, min(datetime) AS start_usage, max(datetime) AS end_usage FROM usage, w WHERE datetime >= w.w AND datetime < w.w + 7 GROUP BY datasetname)
SELECT coalesce(s.datasetname, n.datasetname) AS datasetname,
  CASE WHEN s.datasetname IS NULL THEN n.input_format_short ELSE s.input_format_short END AS input_format_short,
  regexp_replace(CASE WHEN s.datasetname IS NULL THEN n.input_format_desc ELSE s.input_format_desc END, '[0-9]', '', 'g') AS format_desc,
  CASE WHEN s.datasetname IS NULL THEN n.input_project ELSE s.input_project END AS input_project,
  coalesce(s.n_tasks, 0) + coalesce(n.n_tasks, 0) AS n_tasks,
  coalesce(s.start_usage, n.start_usage) AS start_usage,
  coalesce(n.end_usage, s.end_usage) AS end_usage,
  CAST(date_diff('day', coalesce(s.start_usage, n.start_usage), coalesce(n.end_usage, s.end_usage)) AS BIGINT) AS usage_period
FROM stored s FULL OUTER JOIN delta n ON s.datasetname = n.datasetname
