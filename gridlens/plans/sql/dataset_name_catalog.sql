-- Parsed fields of each distinct dataset name; a missing part is NULL.
WITH n AS (SELECT DISTINCT datasetname FROM task_datasets WHERE datasetname IS NOT NULL),
p AS (
  SELECT datasetname,
    contains(datasetname, ':') AS has_colon,
    string_split(regexp_extract(datasetname, '([^:]*)$', 1), '.') AS fields,
    regexp_extract(datasetname, '([^.]*)$', 1) AS tail
  FROM n
),
q AS (
  SELECT *, nullif(regexp_replace(fields[5], '[0-9]', '', 'g'), '') AS fmt FROM p
)
SELECT datasetname,
  nullif(CASE WHEN has_colon THEN regexp_extract(datasetname, '^([^:]*)', 1)
              ELSE regexp_extract(datasetname, '^([^.]*)', 1) END, '') AS scope,
  nullif(CASE WHEN has_colon THEN regexp_extract(datasetname, '^(.*):', 1) END, '') AS input_project,
  nullif(fields[2], '') AS n_dataset,
  nullif(fields[3], '') AS process_desc,
  nullif(fields[4], '') AS prod_step,
  fmt AS input_format,
  nullif(string_split(fmt, '_')[1], '') AS input_format_short,
  nullif(string_split(fmt, '_')[2], '') AS input_format_desc,
  nullif(CASE WHEN contains(tail, '_tid') THEN regexp_extract(tail, '^(.*)_tid', 1) END, '') AS process_tags,
  nullif(regexp_extract(datasetname, '.*_(tid.*)$', 1), '') AS tid
FROM q
