-- Per job: distinct input files and bytes, primary (the job's dataset) and secondary.
WITH ranked AS (
  SELECT pandaid, proddblock, row_number() OVER (PARTITION BY pandaid ORDER BY CASE store WHEN 'recent' THEN 1 WHEN 'archive' THEN 2 WHEN 'active' THEN 3 WHEN 'waiting' THEN 4 WHEN 'defined' THEN 5 ELSE 6 END) AS rn,
    max(coalesce(inputfilebytes, 0)) OVER (PARTITION BY pandaid) AS own
  FROM jobs
),
j AS (SELECT pandaid, proddblock, own FROM ranked WHERE rn = 1),
f AS (SELECT DISTINCT pandaid, fileid, fsize, dataset, proddblock AS fb FROM files WHERE type = 'input'),
c AS (
  SELECT f.pandaid, f.fileid, max(coalesce(f.fsize, 0)) AS fsize,
    max(CASE WHEN f.dataset = j.proddblock THEN 1 ELSE 0 END) AS p,
    max(CASE WHEN (f.dataset = j.proddblock) IS NOT TRUE AND f.fb IS NOT NULL THEN 1 ELSE 0 END) AS s0,
    max(j.own) AS own
  FROM f JOIN j ON f.pandaid = j.pandaid
  GROUP BY f.pandaid, f.fileid
),
c2 AS (SELECT *, CASE WHEN p = 1 THEN 0 ELSE s0 END AS s FROM c)
SELECT pandaid,
  CAST(sum(p + s) AS BIGINT) AS n_files,
  CAST(sum(CASE WHEN p + s > 0 THEN fsize ELSE 0 END) AS BIGINT) AS n_bytes,
  CAST(sum(p) AS BIGINT) AS primary_files,
  CAST(sum(CASE WHEN p = 1 THEN fsize ELSE 0 END) AS BIGINT) AS primary_bytes,
  CAST(sum(s) AS BIGINT) AS secondary_files,
  CAST(sum(CASE WHEN s = 1 THEN fsize ELSE 0 END) AS BIGINT) AS secondary_bytes,
  CAST(CASE WHEN max(own) > 0 THEN max(own) ELSE sum(CASE WHEN p + s > 0 THEN fsize ELSE 0 END) END AS BIGINT) AS input_bytes
FROM c2 GROUP BY pandaid
