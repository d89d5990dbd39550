-- Same-day join of the daily queue snapshots to the queue catalogue (one row per data
-- endpoint) and to the endpoint's storage measures: one row per day, queue and endpoint.
WITH snap AS (
  WITH u AS (SELECT DISTINCT * FROM job_status_log WHERE prodsourcelabel = 'user'),
  g AS (
    SELECT DISTINCT computingsite, CAST(modificationtime AS DATE) AS datetime, pandaid,
      CASE WHEN jobstatus IN ('defined','assigned','activated','starting') THEN 'queued'
           WHEN jobstatus IN ('running','transferring','finished','failed','closed','cancelled') THEN jobstatus END AS g
    FROM u
  ),
  c AS (
    SELECT computingsite, datetime,
      count(*) FILTER (WHERE g = 'queued') AS queued,
      count(*) FILTER (WHERE g = 'running') AS running,
      count(*) FILTER (WHERE g = 'transferring') AS transferring,
      count(*) FILTER (WHERE g = 'finished') AS finished,
      count(*) FILTER (WHERE g = 'failed') AS failed,
      count(*) FILTER (WHERE g = 'closed') AS closed,
      count(*) FILTER (WHERE g = 'cancelled') AS cancelled
    FROM g WHERE g IS NOT NULL GROUP BY computingsite, datetime
  ),
  cc AS (SELECT *, finished + failed + closed + cancelled AS completed FROM c),
  wp AS (
    SELECT computingsite, jobstatus, modificationtime,
      lag(modificationtime) OVER (PARTITION BY pandaid, computingsite
        ORDER BY modificationtime, CASE jobstatus WHEN 'activated' THEN 0 ELSE 1 END) AS other
    FROM u WHERE jobstatus IN ('activated', 'running')
  ),
  rp AS (
    SELECT computingsite, jobstatus, modificationtime,
      lead(modificationtime) OVER (PARTITION BY pandaid, computingsite
        ORDER BY modificationtime, CASE jobstatus WHEN 'running' THEN 0 ELSE 1 END) AS other
    FROM u WHERE jobstatus IN ('running', 'finished')
  ),
  wv AS (SELECT computingsite, CAST(modificationtime AS DATE) AS datetime,
           CAST(abs(epoch(modificationtime) - epoch(other)) AS BIGINT) AS x
         FROM wp WHERE jobstatus = 'running' AND other IS NOT NULL
           AND CAST(other AS DATE) = CAST(modificationtime AS DATE)),
  rv AS (SELECT computingsite, CAST(modificationtime AS DATE) AS datetime,
           CAST(epoch(other) - epoch(modificationtime) AS BIGINT) AS x
         FROM rp WHERE jobstatus = 'running' AND other IS NOT NULL
           AND CAST(other AS DATE) = CAST(modificationtime AS DATE)),
  wm AS (SELECT computingsite, datetime, x, row_number() OVER (PARTITION BY computingsite, datetime ORDER BY count(*) DESC, x) AS r
         FROM wv GROUP BY computingsite, datetime, x),
  rm AS (SELECT computingsite, datetime, x, row_number() OVER (PARTITION BY computingsite, datetime ORDER BY count(*) DESC, x) AS r
         FROM rv GROUP BY computingsite, datetime, x),
  ws AS (SELECT wv.computingsite, wv.datetime,
           CAST((2 * sum(wv.x) + count(*)) // (2 * count(*)) AS DOUBLE) AS mean_wait, round(median(wv.x)) AS median_wait,
           CAST(max(wv.x) AS DOUBLE) AS max_wait, CAST(min(wv.x) AS DOUBLE) AS min_wait,
           CAST(any_value(wm.x) AS DOUBLE) AS mode_wait
         FROM wv JOIN wm ON wm.computingsite = wv.computingsite AND wm.datetime = wv.datetime AND wm.r = 1
         GROUP BY ALL),
  rs AS (SELECT rv.computingsite, rv.datetime,
           CAST((2 * sum(rv.x) + count(*)) // (2 * count(*)) AS DOUBLE) AS mean_run, round(median(rv.x)) AS median_run,
           CAST(max(rv.x) AS DOUBLE) AS max_run, CAST(min(rv.x) AS DOUBLE) AS min_run,
           CAST(any_value(rm.x) AS DOUBLE) AS mode_run
         FROM rv JOIN rm ON rm.computingsite = rv.computingsite AND rm.datetime = rv.datetime AND rm.r = 1
         GROUP BY ALL)
  SELECT cc.datetime, cc.computingsite, queued, running, transferring, finished, failed, closed, cancelled, completed,
    CASE WHEN completed = 0 THEN 0.0 ELSE ((2 * queued * 10000 + completed) // (2 * completed)) / 10000.0 END AS utilization,
    CASE WHEN running = 0 THEN 0.0 ELSE ((2 * queued * 10000 + running) // (2 * running)) / 10000.0 END AS fullness,
    CASE WHEN completed = 0 THEN 0.0 ELSE ((2 * finished * 10000 + completed) // (2 * completed)) / 10000.0 END AS efficiency,
    mean_wait, median_wait, max_wait, min_wait, mode_wait, mean_run, median_run, max_run, min_run, mode_run
  FROM cc JOIN ws USING (computingsite, datetime) JOIN rs USING (computingsite, datetime)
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
st AS (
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
)
SELECT snap.datetime, snap.computingsite, cat.rse, snap.* EXCLUDE (datetime, computingsite),
  cat.* EXCLUDE (datetime, queue, rse), st.* EXCLUDE (datetime, rse, storage_timestamp)
FROM snap JOIN cat ON cat.datetime = snap.datetime AND cat.queue = snap.computingsite
JOIN st ON st.datetime = snap.datetime AND st.rse = cat.rse
