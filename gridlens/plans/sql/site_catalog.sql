-- Daily site positions and tiers with the same day's capacity figures.
WITH d AS (
  SELECT CAST(datetime AS DATE) AS day, body,
    row_number() OVER (PARTITION BY CAST(datetime AS DATE) ORDER BY datetime DESC, body DESC) AS rn
  FROM feed_documents WHERE feed = 'sites'
),
k AS (SELECT day, body, unnest(json_keys(body)) AS key FROM d WHERE rn = 1),
v AS (SELECT day, key, json_extract(body, '$."' || key || '"') AS v FROM k)
,
cd AS (
  SELECT CAST(datetime AS DATE) AS day, body,
    row_number() OVER (PARTITION BY CAST(datetime AS DATE) ORDER BY datetime DESC, body DESC) AS rn
  FROM feed_documents WHERE feed = 'site_capacity'
),
ck AS (SELECT day, body, unnest(json_keys(body)) AS key FROM cd WHERE rn = 1),
cv AS (SELECT day, key, json_extract(body, '$."' || key || '"') AS v FROM ck)
SELECT v.day AS datetime, v.key AS site,
  TRY_CAST(json_extract_string(v.v, '$.latitude') AS DOUBLE) AS latitude,
  TRY_CAST(json_extract_string(v.v, '$.longitude') AS DOUBLE) AS longitude,
  TRY_CAST(json_extract_string(v.v, '$.tier_level') AS BIGINT) AS tier_level,
  json_extract_string(v.v, '$.cloud') AS cloud,
  TRY_CAST(json_extract_string(cv.v, '$.cores') AS BIGINT) AS cores,
  TRY_CAST(json_extract_string(cv.v, '$.cpu_capacity') AS DOUBLE) AS cpu_capacity,
  TRY_CAST(json_extract_string(cv.v, '$.slots') AS BIGINT) AS slots,
  TRY_CAST(json_extract_string(cv.v, '$.coreenergy') AS DOUBLE) AS coreenergy,
  TRY_CAST(json_extract_string(cv.v, '$.corepower') AS DOUBLE) AS corepower
FROM v LEFT JOIN cv ON cv.day = v.day AND cv.key = v.key
