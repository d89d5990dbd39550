-- Distinct dataset, day, task, queue, project, data type and user of user jobs on clean derived datasets.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pandaid ORDER BY
    CASE store WHEN 'recent' THEN 1 WHEN 'active' THEN 2 WHEN 'waiting' THEN 3 ELSE 4 END) AS rn
  FROM jobs WHERE store IN ('defined', 'waiting', 'active', 'recent')
)
SELECT DISTINCT proddblock AS datasetname, CAST(modificationtime AS DATE) AS datetime, jeditaskid, computingsite,
  inputfileproject, inputfiletype, produsername
FROM ranked
WHERE rn = 1 AND prodsourcelabel = 'user' AND (proddblock LIKE 'mc%' OR proddblock LIKE 'data%')
  AND contains(proddblock, '.DAOD')
  AND NOT (contains(proddblock, 'debug') OR contains(proddblock, 'scout') OR contains(proddblock, 'hlt')
           OR contains(proddblock, 'calibration'))
