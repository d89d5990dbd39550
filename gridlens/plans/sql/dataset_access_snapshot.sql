-- Daily dataset, task, queue and user rows joined to the same day's catalogue of the queue and
-- to the dataset's replicas accessed that day (on the dataset, not the endpoint).
WITH tu AS (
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
),
cat AS (
  WITH d AS (
    SELECT CAST(datetime AS DATE) AS day, body,
      row_number() OVER (PARTITION BY CAST(datetime AS DATE) ORDER BY datetime DESC, body DESC) AS rn
    FROM feed_documents WHERE feed = 'queues'
  ),
  k AS (SELECT day, body, unnest(json_keys(body)) AS key FROM d WHERE rn = 1),
  v AS (SELECT day, key, json_extract(body, '$."' || key || '"') AS v FROM k)
  ,
  q AS (
    SELECT day AS datetime, key AS queue, json_extract_string(v, '$.atlas_site') AS site,
      json_extract_string(v, '$.cloud') AS cloud,
      coalesce(TRY_CAST(json_extract_string(v, '$.tier_level') AS BIGINT), 0) AS tier_level,
      CASE WHEN coalesce(TRY_CAST(json_extract_string(v, '$.transferringlimit') AS BIGINT), 0) = 0 THEN 2000
           ELSE TRY_CAST(json_extract_string(v, '$.transferringlimit') AS BIGINT) END AS transferring_limit,
      json_extract_string(v, '$.status') AS status, json_extract_string(v, '$.state') AS state,
      json_extract_string(v, '$.resource_type') AS resource_type,
      coalesce(TRY_CAST(json_extract_string(v, '$.nodes') AS BIGINT), 0) AS nodes,
      coalesce(TRY_CAST(json_extract_string(v, '$.corepower') AS DOUBLE), 0.0) AS corepower,
      coalesce(TRY_CAST(json_extract_string(v, '$.corecount') AS DOUBLE), 0.0) AS corecount,
      CASE WHEN coalesce(json_extract_string(v, '$.region'), '') = '' THEN 'unknown'
           ELSE json_extract_string(v, '$.region') END AS region,
      list_distinct(list_filter(coalesce(json_extract_string(v, '$.astorages.*[*]'), []),
        lambda x: x IS NOT NULL AND (contains(x, 'DATADISK') OR contains(x, 'VP_DISK')))) AS eps
    FROM v
  )
  SELECT datetime, queue, site, cloud, tier_level, transferring_limit, status, state, resource_type, nodes,
    corepower, corecount, region, unnest(CASE WHEN len(eps) > 0 THEN eps ELSE ['no rse'] END) AS rse
  FROM q
),
cq AS (SELECT DISTINCT datetime, queue, site, cloud, tier_level, transferring_limit, status, state, resource_type AS cric_resource_type, nodes, corepower, corecount, region FROM cat),
rep AS (
  SELECT r.scope, r.name, r.rse, r.state, ru.rule_id,
    CASE WHEN ru.rule_id IS NULL THEN 'tmp' WHEN ru.expires_at IS NULL THEN 'primary' ELSE 'secondary' END AS replica_type,
    round(CAST(r.bytes AS DOUBLE) / 1099511627776.0, 6) AS size_tb, r.length, r.accessed_at, m.project,
    split_part(m.datatype, '_', 1) AS data_type,
    CASE WHEN contains(m.datatype, '_') THEN substr(m.datatype, instr(m.datatype, '_') + 1) END AS data_detail
  FROM (SELECT DISTINCT * FROM replicas
        WHERE name IN (SELECT regexp_extract(datasetname, '([^:]*)$', 1) FROM tu)) r
  LEFT JOIN rules ru ON ru.scope = r.scope AND ru.name = r.name AND ru.rse_expression = r.rse
  LEFT JOIN dataset_metadata m ON m.name = r.name
)
SELECT tu.datetime, tu.computingsite, tu.datasetname, tu.jeditaskid, tu.inputfileproject, tu.inputfiletype,
  tu.produsername, cq.site, cq.cloud, cq.tier_level, cq.transferring_limit, cq.status, cq.state, cq.cric_resource_type,
  cq.nodes, cq.corepower, cq.corecount, cq.region, rep.scope, rep.rse AS replica_rse, rep.state AS replica_state,
  rep.rule_id, rep.replica_type, rep.size_tb, rep.length, rep.accessed_at, rep.project, rep.data_type, rep.data_detail
FROM tu JOIN cq ON cq.datetime = tu.datetime AND cq.queue = tu.computingsite
JOIN rep ON CAST(rep.accessed_at AS DATE) = tu.datetime AND rep.name = regexp_extract(tu.datasetname, '([^:]*)$', 1)
