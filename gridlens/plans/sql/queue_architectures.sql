-- Daily first architecture, instruction set and type per queue, 'unknown' when missing.
WITH d AS (
  SELECT CAST(datetime AS DATE) AS day, body,
    row_number() OVER (PARTITION BY CAST(datetime AS DATE) ORDER BY datetime DESC, body DESC) AS rn
  FROM feed_documents WHERE feed = 'architectures'
),
k AS (SELECT day, body, unnest(json_keys(body)) AS key FROM d WHERE rn = 1),
v AS (SELECT day, key, json_extract(body, '$."' || key || '"') AS v FROM k)

SELECT day AS datetime, key AS queue,
  CASE WHEN coalesce(json_extract_string(v, '$.architectures[0].arch[0]'), '') = '' THEN 'unknown'
       ELSE json_extract_string(v, '$.architectures[0].arch[0]') END AS arch,
  CASE WHEN coalesce(json_extract_string(v, '$.architectures[0].instr[0]'), '') = '' THEN 'unknown'
       ELSE json_extract_string(v, '$.architectures[0].instr[0]') END AS instr,
  CASE WHEN coalesce(json_extract_string(v, '$.architectures[0].type'), '') = '' THEN 'unknown'
       ELSE json_extract_string(v, '$.architectures[0].type') END AS type
FROM v
