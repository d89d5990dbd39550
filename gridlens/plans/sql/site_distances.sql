-- Daily directed site closeness: keys split at the first ':', entries without a closeness dropped.
WITH d AS (
  SELECT CAST(datetime AS DATE) AS day, body,
    row_number() OVER (PARTITION BY CAST(datetime AS DATE) ORDER BY datetime DESC, body DESC) AS rn
  FROM feed_documents WHERE feed = 'distances'
),
k AS (SELECT day, body, unnest(json_keys(body)) AS key FROM d WHERE rn = 1),
v AS (SELECT day, key, json_extract(body, '$."' || key || '"') AS v FROM k)

SELECT day AS datetime, regexp_extract(key, '^([^:]*)', 1) AS src, regexp_extract(key, '^[^:]*:(.*)$', 1) AS dest,
  TRY_CAST(json_extract_string(v, '$.closeness.latest') AS DOUBLE) AS closeness
FROM v WHERE json_extract_string(v, '$.closeness.latest') IS NOT NULL
