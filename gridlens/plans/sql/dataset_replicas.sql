-- Replicas of the datasets used on the newest job day, matched to rules and metadata.
WITH h AS (SELECT CAST(max(modificationtime) AS DATE) AS d FROM jobs),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pandaid ORDER BY CASE store WHEN 'recent' THEN 1 WHEN 'active' THEN 2 WHEN 'waiting' THEN 3 ELSE 4 END) AS rn
  FROM jobs WHERE store IN ('defined', 'waiting', 'active', 'recent')
),
used AS (
  SELECT DISTINCT regexp_extract(proddblock, '([^:]*)$', 1) AS name
  FROM ranked, h
  WHERE rn = 1 AND prodsourcelabel = 'user' AND CAST(modificationtime AS DATE) = h.d
    AND (proddblock LIKE 'mc%' OR proddblock LIKE 'data%') AND contains(proddblock, '.DAOD')
    AND NOT (contains(proddblock, 'debug') OR contains(proddblock, 'scout') OR contains(proddblock, 'hlt')
             OR contains(proddblock, 'calibration'))
),
r AS (SELECT DISTINCT * FROM replicas WHERE name IN (SELECT name FROM used))
SELECT (SELECT d FROM h) AS datetime, r.scope, r.name, r.rse, r.state, ru.rule_id,
  CASE WHEN ru.rule_id IS NULL THEN 'tmp' WHEN ru.expires_at IS NULL THEN 'primary' ELSE 'secondary' END AS replica_type,
  round(CAST(r.bytes AS DOUBLE) / 1099511627776.0, 6) AS size_tb, r.length, r.accessed_at, m.project,
  split_part(m.datatype, '_', 1) AS data_type,
  CASE WHEN contains(m.datatype, '_') THEN substr(m.datatype, instr(m.datatype, '_') + 1) END AS data_detail
FROM r LEFT JOIN rules ru ON ru.scope = r.scope AND ru.name = r.name AND ru.rse_expression = r.rse
LEFT JOIN dataset_metadata m ON m.name = r.name
