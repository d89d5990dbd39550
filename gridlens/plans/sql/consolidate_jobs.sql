-- One row per job: the copy in the most advanced store, byte counts the maximum over copies.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pandaid ORDER BY CASE store WHEN 'recent' THEN 1 WHEN 'archive' THEN 2 WHEN 'active' THEN 3 WHEN 'waiting' THEN 4 WHEN 'defined' THEN 5 ELSE 6 END) AS rn,
    max(coalesce(inputfilebytes, 0)) OVER (PARTITION BY pandaid) AS in_b,
    max(coalesce(outputfilebytes, 0)) OVER (PARTITION BY pandaid) AS out_b
  FROM jobs
)
SELECT pandaid, jeditaskid, store, jobstatus, computingsite, prodsourcelabel, produsername, gshare,
  resource_type, proddblock, nucleus, actualcorecount, creationtime, starttime, endtime, modificationtime,
  in_b AS inputfilebytes, out_b AS outputfilebytes
FROM ranked WHERE rn = 1
