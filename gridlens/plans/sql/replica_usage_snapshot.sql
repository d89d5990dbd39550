-- Each day's replicas of the datasets used that day, crossed with the queues that list the
-- replica's endpoint that day, with that day's per-dataset, per-queue usage (NULL when idle).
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
usage AS (
  WITH t AS (
    SELECT jeditaskid, CAST(modificationtime AS DATE) AS day FROM tasks
    WHERE tasktype = 'anal' AND status IN ('finished', 'done', 'failed') AND endtime IS NOT NULL
  ),
  d AS (
    SELECT jeditaskid, datasetname FROM (
      SELECT *, row_number() OVER (PARTITION BY datasetid ORDER BY jeditaskid) AS rn
      FROM task_datasets WHERE type = 'input' AND masterid IS NULL) WHERE rn = 1
  ),
  ti AS (
    SELECT t.jeditaskid, d.datasetname, t.day FROM t JOIN d ON d.jeditaskid = t.jeditaskid
    WHERE (d.datasetname LIKE 'mc%' OR d.datasetname LIKE 'data%') AND d.datasetname LIKE '%.DAOD%'
      AND d.datasetname NOT LIKE '%debug%' AND d.datasetname NOT LIKE '%scout%'
      AND d.datasetname NOT LIKE '%hlt%' AND d.datasetname NOT LIKE '%calibration%'
  ),
  j AS (
    SELECT pandaid, jeditaskid, proddblock FROM (
      SELECT *, row_number() OVER (PARTITION BY pandaid ORDER BY CASE store WHEN 'recent' THEN 1 WHEN 'archive' THEN 2
        WHEN 'active' THEN 3 WHEN 'waiting' THEN 4 WHEN 'defined' THEN 5 ELSE 6 END) AS rn FROM jobs) WHERE rn = 1
  ),
  tj AS (SELECT ti.jeditaskid, ti.datasetname, ti.day, j.pandaid FROM ti JOIN j
         ON j.jeditaskid = ti.jeditaskid AND j.proddblock = ti.datasetname),
  k AS (
    SELECT DISTINCT pandaid, modificationtime, jobstatus, prodsourcelabel, computingsite FROM job_status_log
    WHERE pandaid IN (SELECT pandaid FROM tj) AND jobstatus IN ('activated', 'running', 'finished', 'failed')
  ),
  w AS (
    SELECT pandaid, computingsite, jobstatus, modificationtime,
      lag(modificationtime) OVER o AS prev, lead(modificationtime) OVER o AS nxt
    FROM k WINDOW o AS (PARTITION BY pandaid ORDER BY modificationtime,
      CASE jobstatus WHEN 'activated' THEN 6 WHEN 'running' THEN 9 WHEN 'finished' THEN 13 ELSE 14 END,
      computingsite, prodsourcelabel NULLS FIRST)
  ),
  rr AS (
    SELECT pandaid, computingsite AS log_queue,
      CAST(epoch(modificationtime) - epoch(prev) AS BIGINT) AS qt,
      CAST(epoch(nxt) - epoch(modificationtime) AS BIGINT) AS rt
    FROM w WHERE jobstatus = 'running'
  )
  SELECT tj.datasetname, tj.day, rr.log_queue AS computingsite,
    count(DISTINCT tj.jeditaskid) AS tasks, count(DISTINCT tj.pandaid) AS jobs,
    CASE WHEN count(qt) > 0 THEN CAST((2 * sum(qt) + count(qt)) // (2 * count(qt)) AS DOUBLE) END AS avg_seconds_before_running,
    CASE WHEN count(rt) > 0 THEN CAST((2 * sum(rt) + count(rt)) // (2 * count(rt)) AS DOUBLE) END AS avg_seconds_after_running
  FROM tj JOIN rr ON rr.pandaid = tj.pandaid
  GROUP BY tj.datasetname, tj.day, rr.log_queue
),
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
),
used AS (SELECT DISTINCT datasetname, datetime, regexp_extract(datasetname, '([^:]*)$', 1) AS name FROM tu)
SELECT u.datasetname, u.datetime, c.queue AS computingsite, rep.rse, rep.scope, rep.state, rep.rule_id,
  rep.replica_type, rep.size_tb, rep.length, rep.accessed_at, rep.project, rep.data_type, rep.data_detail,
  c.site, c.cloud, c.state AS queue_state, g.tasks, g.jobs, g.avg_seconds_before_running, g.avg_seconds_after_running
FROM used u JOIN rep ON rep.name = u.name
JOIN cat c ON c.datetime = u.datetime AND c.rse = rep.rse
LEFT JOIN usage g ON g.datasetname = u.datasetname AND g.day = u.datetime AND g.computingsite = c.queue
