-- Finished human analysis jobs inside an ended task attempt that read a build library:
-- times, finalizing from the log per logged queue, name fields, counters, queue attributes.
WITH ranked AS (
  SELECT *, max(coalesce(inputfilebytes, 0)) OVER (PARTITION BY pandaid) AS in_b,
    max(coalesce(outputfilebytes, 0)) OVER (PARTITION BY pandaid) AS out_b,
    row_number() OVER (PARTITION BY pandaid ORDER BY
      CASE store WHEN 'recent' THEN 1 WHEN 'archive' THEN 2 WHEN 'active' THEN 3 WHEN 'waiting' THEN 4
        WHEN 'defined' THEN 5 ELSE 6 END) AS rn
  FROM jobs
),
j AS (
  SELECT * REPLACE (in_b AS inputfilebytes, out_b AS outputfilebytes) FROM ranked
  WHERE rn = 1 AND jobstatus = 'finished' AND prodsourcelabel = 'user' AND gshare = 'User Analysis'
    AND produsername NOT IN ('artprod', 'gangarbt') AND NOT starts_with(processingtype, 'gangarobot')
    AND (proddblock LIKE 'mc%' OR proddblock LIKE 'data%')
    AND proddblock NOT LIKE '%debug%' AND proddblock NOT LIKE '%scout%'
    AND proddblock NOT LIKE '%hlt%' AND proddblock NOT LIKE '%calibration%'
),
lib AS (SELECT pandaid, max(fsize) AS lib_size FROM files WHERE contains(dataset, '.lib.') GROUP BY pandaid),
inside AS (
  SELECT j.*, lib.lib_size, a.attemptnr, a.endstatus AS attempt_status
  FROM j JOIN lib ON lib.pandaid = j.pandaid
  JOIN task_attempts a ON a.jeditaskid = j.jeditaskid AND a.endstatus IN ('finished', 'failed', 'done', 'broken', 'aborted')
   AND j.creationtime >= a.starttime AND j.endtime <= a.endtime
),
lg AS (SELECT DISTINCT * FROM job_status_log WHERE pandaid IN (SELECT pandaid FROM inside)),
iv AS (
  SELECT *, CAST(epoch(lead(modificationtime) OVER (PARTITION BY pandaid ORDER BY modificationtime,
    coalesce(list_position(['pending','defined','waiting','throttled','assigned','activated','sent',
      'starting','running','holding','merging','transferring','finished','failed','closed','cancelled'],
      jobstatus), 0), computingsite, prodsourcelabel NULLS FIRST)) - epoch(modificationtime) AS BIGINT) AS secs
  FROM lg
),
prof AS (
  SELECT pandaid, computingsite,
    min(modificationtime) FILTER (WHERE jobstatus = 'transferring') AS transferring_start,
    min(modificationtime) FILTER (WHERE jobstatus = 'merging') AS merging_start,
    CAST(coalesce(sum(secs) FILTER (WHERE jobstatus = 'transferring'), 0) AS BIGINT) AS transferring_time,
    CAST(coalesce(sum(secs) FILTER (WHERE jobstatus = 'merging'), 0) AS BIGINT) AS merging_time
  FROM iv GROUP BY pandaid, computingsite
),
jt AS (
  SELECT i.pandaid, i.jeditaskid, i.attemptnr, i.attempt_status, p.computingsite, i.jobstatus AS job_status,
    i.produsername, i.gshare, i.resource_type, i.cpuconsumptionunit, i.proddblock, i.homepackage, i.atlasrelease,
    i.cmtconfig, i.transformation, i.creationtime, i.starttime, i.endtime, i.modificationtime AS last_change,
    CAST(epoch(i.starttime) - epoch(i.creationtime) AS BIGINT) AS waiting_time,
    CAST(epoch(i.endtime) - epoch(i.starttime) AS BIGINT) AS execution_time,
    CAST(epoch(i.modificationtime) - epoch(i.creationtime) AS BIGINT) AS total_time,
    p.transferring_start, p.transferring_time, p.merging_start, p.merging_time,
    CASE WHEN list_contains(string_split(coalesce(i.specialhandling, ''), ','), 'sj') THEN 'scout'
         WHEN list_contains(string_split(coalesce(i.specialhandling, ''), ','), 'debug') THEN 'debug'
         WHEN list_contains(string_split(coalesce(i.specialhandling, ''), ','), 'express') THEN 'express'
         ELSE 'other' END AS job_type,
    CASE WHEN contains(i.proddblock, ':') THEN nullif(regexp_extract(i.proddblock, '^(.*):', 1), '') END
      AS input_project,
    nullif(string_split(regexp_extract(i.proddblock, '([^:]*)$', 1), '.')[2], '') AS n_dataset,
    nullif(string_split(regexp_extract(i.proddblock, '([^:]*)$', 1), '.')[3], '') AS process_desc,
    nullif(string_split(regexp_extract(i.proddblock, '([^:]*)$', 1), '.')[4], '') AS prod_step,
    nullif(regexp_replace(string_split(regexp_extract(i.proddblock, '([^:]*)$', 1), '.')[5], '[0-9]', '', 'g'), '')
      AS input_format,
    nullif(regexp_extract(i.proddblock, '.*_(tid.*)$', 1), '') AS tid,
    i.lib_size, i.corecount, i.actualcorecount, i.nevents, i.ninputdatafiles, i.noutputdatafiles, i.inputfilebytes, i.outputfilebytes, i.cpuconsumptiontime, i.hs06sec, i.avgrss, i.avgpss, i.avgswap, i.avgvmem, i.raterbytes, i.ratewbytes, i.totrbytes, i.totwbytes
  FROM inside i JOIN prof p ON p.pandaid = i.pandaid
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
)
SELECT jt.*, c.site, c.cloud, c.tier_level, c.transferring_limit, c.status, c.state, c.cric_resource_type, c.nodes,
  c.corepower, c.corecount AS queue_corecount, c.region
FROM jt ASOF JOIN cat c ON jt.computingsite = c.queue AND CAST(jt.last_change AS DATE) >= c.day
