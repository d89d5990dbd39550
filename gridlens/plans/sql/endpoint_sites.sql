-- Daily storage endpoint to the smallest site name listing it, with that site's attributes.
WITH d AS (
  SELECT CAST(datetime AS DATE) AS day, body,
    row_number() OVER (PARTITION BY CAST(datetime AS DATE) ORDER BY datetime DESC, body DESC) AS rn
  FROM feed_documents WHERE feed = 'sites'
),
k AS (SELECT day, body, unnest(json_keys(body)) AS key FROM d WHERE rn = 1),
v AS (SELECT day, key, json_extract(body, '$."' || key || '"') AS v FROM k)
,
e AS (
  SELECT day, key AS site, v,
    unnest(CASE WHEN json_type(json_extract(v, '$.ddmendpoints')) = 'ARRAY'
                THEN json_extract_string(v, '$.ddmendpoints[*]')
                WHEN json_type(json_extract(v, '$.ddmendpoints')) = 'OBJECT'
                THEN json_keys(json_extract(v, '$.ddmendpoints')) ELSE [] END) AS rse
  FROM v
),
r AS (SELECT *, row_number() OVER (PARTITION BY day, rse ORDER BY site) AS rn FROM e WHERE rse IS NOT NULL)
SELECT day AS datetime, rse, site, json_extract_string(v, '$.cloud') AS cloud,
  json_extract_string(v, '$.grid_flavour') AS grid_flavour, json_extract_string(v, '$.state') AS state,
  concat_ws(',', json_extract_string(v, '$.latitude'), json_extract_string(v, '$.longitude')) AS position,
  TRY_CAST(json_extract_string(v, '$.corepower') AS DOUBLE) AS corepower,
  CASE WHEN coalesce(TRY_CAST(json_extract_string(v, '$.rc_tier_level') AS BIGINT), 0) <> 0
       THEN TRY_CAST(json_extract_string(v, '$.rc_tier_level') AS BIGINT)
       ELSE TRY_CAST(json_extract_string(v, '$.tier_level') AS BIGINT) END AS tier
FROM r WHERE rn = 1
