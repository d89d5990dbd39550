-- Candidate destinations of every dataset with a primary replica: the sites holding it (endpoint
-- map of the last day), their newest distance edges, and the last day's queue metrics there.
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
d AS (
  SELECT CAST(datetime AS DATE) AS day, body,
    row_number() OVER (PARTITION BY CAST(datetime AS DATE) ORDER BY datetime DESC, body DESC) AS rn
  FROM feed_documents WHERE feed = 'queues'
),
k AS (SELECT day, body, unnest(json_keys(body)) AS key FROM d WHERE rn = 1),
v AS (SELECT day, key, json_extract(body, '$."' || key || '"') AS v FROM k),
cat AS (
  SELECT day, key AS queue, json_extract_string(v, '$.atlas_site') AS site,
    json_extract_string(v, '$.cloud') AS cloud,
    coalesce(TRY_CAST(json_extract_string(v, '$.tier_level') AS BIGINT), 0) AS tier_level,
    CASE WHEN coalesce(TRY_CAST(json_extract_string(v, '$.transferringlimit') AS BIGINT), 0) = 0 THEN 2000
         ELSE TRY_CAST(json_extract_string(v, '$.transferringlimit') AS BIGINT) END AS transferring_limit,
    json_extract_string(v, '$.status') AS status, json_extract_string(v, '$.state') AS state,
    json_extract_string(v, '$.resource_type') AS cric_resource_type,
    coalesce(TRY_CAST(json_extract_string(v, '$.nodes') AS BIGINT), 0) AS nodes,
    coalesce(TRY_CAST(json_extract_string(v, '$.corepower') AS DOUBLE), 0.0) AS corepower,
    coalesce(TRY_CAST(json_extract_string(v, '$.corecount') AS DOUBLE), 0.0) AS corecount,
    CASE WHEN coalesce(json_extract_string(v, '$.region'), '') = '' THEN 'unknown'
         ELSE json_extract_string(v, '$.region') END AS region
  FROM v
),
es AS (
  SELECT s.*, c.site, c.cloud, c.tier_level, c.transferring_limit, c.status, c.state, c.cric_resource_type, c.nodes,
    c.corepower, c.corecount, c.region
  FROM snap s ASOF JOIN cat c ON s.computingsite = c.queue AND s.datetime >= c.day
),
lastday AS (SELECT max(datetime) AS last FROM es),
metrics AS (SELECT es.* FROM es, lastday WHERE datetime = last),
ep_all AS (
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
),
ep AS (SELECT rse, site AS src FROM ep_all WHERE datetime = (SELECT max(datetime) FROM ep_all, lastday WHERE datetime <= last)),
dist AS (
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
),
edges AS (SELECT src, dest AS site, closeness FROM dist
          WHERE datetime = (SELECT max(datetime) FROM dist, lastday WHERE datetime <= last)),
prim AS (
  SELECT DISTINCT r.scope, r.name, r.rse FROM replicas r
  JOIN rules u ON u.scope = r.scope AND u.name = r.name AND u.rse_expression = r.rse
  WHERE u.expires_at IS NULL
)
SELECT DISTINCT p.scope, p.name, p.rse, ep.src, e.site, e.closeness, m.datetime, m.computingsite, m.queued, m.running, m.transferring, m.finished, m.failed, m.closed, m.cancelled, m.completed, m.utilization, m.fullness, m.efficiency, m.mean_wait, m.median_wait, m.max_wait, m.min_wait, m.mode_wait, m.mean_run, m.median_run, m.max_run, m.min_run, m.mode_run, m.cloud, m.tier_level, m.transferring_limit, m.status, m.state, m.cric_resource_type, m.nodes, m.corepower, m.corecount, m.region
FROM prim p JOIN ep ON ep.rse = p.rse JOIN edges e ON e.src = ep.src JOIN metrics m ON m.site = e.site
