-- Daily queue attributes from the newest queue document of each day, one row per data endpoint.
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
