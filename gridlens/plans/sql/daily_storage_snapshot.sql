-- Daily storage measures per endpoint from the newest storage document of each day.
WITH d AS (
  SELECT CAST(datetime AS DATE) AS day, body,
    row_number() OVER (PARTITION BY CAST(datetime AS DATE) ORDER BY datetime DESC, body DESC) AS rn
  FROM feed_documents WHERE feed = 'storage'
),
k AS (SELECT day, body, unnest(json_keys(body)) AS key FROM d WHERE rn = 1),
v AS (SELECT day, key, json_extract(body, '$."' || key || '"') AS v FROM k)

SELECT day AS datetime, key AS rse,
  TRY_CAST(json_extract_string(v, '$."Avg tombstone"') AS DOUBLE) AS avg_tombstone,
  TRY_CAST(json_extract_string(v, '$."Min space"') AS DOUBLE) AS min_space,
  TRY_CAST(json_extract_string(v, '$."Free(storage)"') AS DOUBLE) AS free_storage,
  TRY_CAST(json_extract_string(v, '$."Primary diff"') AS DOUBLE) AS primary_diff,
  TRY_CAST(json_extract_string(v, '$."Quota(other)"') AS DOUBLE) AS quota_other,
  TRY_CAST(json_extract_string(v, '$."Total(storage)"') AS DOUBLE) AS total_storage,
  TRY_CAST(json_extract_string(v, '$."Used(dark)"') AS DOUBLE) AS used_dark,
  TRY_CAST(json_extract_string(v, '$."Used(other)"') AS DOUBLE) AS used_other,
  TRY_CAST(json_extract_string(v, '$."Used(rucio)"') AS DOUBLE) AS used_rucio,
  TRY_CAST(json_extract_string(v, '$."Difference"') AS DOUBLE) AS difference,
  TRY_CAST(json_extract_string(v, '$."Persistent"') AS DOUBLE) AS persistent,
  TRY_CAST(json_extract_string(v, '$."Temporary"') AS DOUBLE) AS temporary,
  TRY_CAST(json_extract_string(v, '$."Unlocked"') AS DOUBLE) AS unlocked,
  json_extract_string(v, '$."Storage Timestamp"') AS storage_timestamp
FROM v
