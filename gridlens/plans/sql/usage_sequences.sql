-- Per dataset: weekly counts in week order, the same without the last week, and whether it was used.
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
u AS (SELECT *, CAST(date_trunc('week', datetime) AS DATE) AS week FROM usage WHERE input_format_short = 'DAOD'),
b AS (SELECT min(week) AS lo, max(week) AS hi FROM u),
weeks AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE) AS week FROM b),
c AS (SELECT datasetname, week, count(DISTINCT jeditaskid) AS n FROM u GROUP BY datasetname, week),
grid AS (
  SELECT ds.datasetname, w.week, CAST(coalesce(c.n, 0) AS BIGINT) AS n_tasks
  FROM (SELECT DISTINCT datasetname FROM u) ds JOIN weeks w ON TRUE
  LEFT JOIN c ON c.datasetname = ds.datasetname AND c.week = w.week
),
s AS (SELECT datasetname, list(n_tasks ORDER BY week) AS sequence FROM grid GROUP BY datasetname)
SELECT datasetname, sequence, list_slice(sequence, 1, len(sequence) - 1) AS train_sequence,
  CAST(CASE WHEN sequence[-1] > 0 THEN 1 ELSE 0 END AS BIGINT) AS label
FROM s
