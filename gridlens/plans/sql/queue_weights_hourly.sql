-- Hourly queue weight per queue and CPU type for the newest hour with job timings: per-queue
-- baselines over the 96 hours before, global baselines over the week of daily snapshots before.
WITH enh AS (
  WITH jt AS (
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
  ),
  b AS (SELECT date_trunc('hour', min(modificationtime)) AS lo, date_trunc('hour', max(modificationtime)) AS hi
        FROM job_status_log),
  aj AS (
    SELECT pandaid, computingsite, cpuconsumptionunit, modificationtime AS archived FROM (
      SELECT *, row_number() OVER (PARTITION BY pandaid ORDER BY CASE store WHEN 'recent' THEN 1 ELSE 2 END) AS rn
      FROM jobs WHERE store IN ('recent', 'archive')) WHERE rn = 1
  ),
  rows_ AS (
    SELECT DISTINCT date_trunc('hour', l.modificationtime) AS period, a.computingsite, a.cpuconsumptionunit, l.pandaid,
      CASE WHEN l.jobstatus IN ('defined', 'assigned', 'activated', 'starting') THEN 'queued'
           WHEN l.jobstatus IN ('running', 'transferring', 'finished', 'failed', 'closed', 'cancelled') THEN l.jobstatus
      END AS g
    FROM job_status_log l JOIN aj a ON a.pandaid = l.pandaid
    WHERE a.archived < date_trunc('hour', l.modificationtime) + INTERVAL 1 HOUR
  ),
  c0 AS (
    SELECT period, computingsite, cpuconsumptionunit,
      count(*) FILTER (WHERE g = 'queued') AS queued,
      count(*) FILTER (WHERE g = 'running') AS running,
      count(*) FILTER (WHERE g = 'transferring') AS transferring,
      count(*) FILTER (WHERE g = 'finished') AS finished,
      count(*) FILTER (WHERE g = 'failed') AS failed,
      count(*) FILTER (WHERE g = 'closed') AS closed,
      count(*) FILTER (WHERE g = 'cancelled') AS cancelled
    FROM rows_ WHERE g IS NOT NULL GROUP BY period, computingsite, cpuconsumptionunit
  ),
  c1 AS (SELECT *, finished + failed + closed + cancelled AS completed FROM c0),
  util AS (
    SELECT *, CASE WHEN completed = 0 THEN 0.0 ELSE ((2 * queued * 10000 + completed) // (2 * completed)) / 10000.0 END AS utilization,
      CASE WHEN running = 0 THEN 0.0 ELSE ((2 * queued * 10000 + running) // (2 * running)) / 10000.0 END AS fullness,
      CASE WHEN completed = 0 THEN 0.0 ELSE ((2 * finished * 10000 + completed) // (2 * completed)) / 10000.0 END AS efficiency
    FROM c1
  ),
  cd AS (
    SELECT CAST(datetime AS DATE) AS day, body,
      row_number() OVER (PARTITION BY CAST(datetime AS DATE) ORDER BY datetime DESC, body DESC) AS rn
    FROM feed_documents WHERE feed = 'queues'
  ),
  ck AS (SELECT day, body, unnest(json_keys(body)) AS key FROM cd WHERE rn = 1),
  cv AS (SELECT day, key, json_extract(body, '$."' || key || '"') AS v FROM ck),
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
    FROM cv
  ),
  ue AS (
    SELECT u.*, c.site, c.cloud, c.tier_level, c.cric_resource_type
    FROM util u ASOF JOIN cat c ON u.computingsite = c.queue AND CAST(u.period AS DATE) >= c.day
  ),
  rolled AS (
    SELECT date_trunc('hour', period) AS period, computingsite, cpuconsumptionunit, site, cloud, tier_level,
      cric_resource_type,
      CAST(sum(queued) AS BIGINT) AS queued,
      CAST(sum(running) AS BIGINT) AS running,
      CAST(sum(transferring) AS BIGINT) AS transferring,
      CAST(sum(finished) AS BIGINT) AS finished,
      CAST(sum(failed) AS BIGINT) AS failed,
      CAST(sum(closed) AS BIGINT) AS closed,
      CAST(sum(cancelled) AS BIGINT) AS cancelled,
      CAST(sum(completed) AS BIGINT) AS completed,
      round(avg(utilization)::DECIMAL(38, 12), 4)::DOUBLE AS utilization,
      round(avg(fullness)::DECIMAL(38, 12), 4)::DOUBLE AS fullness,
      round(avg(efficiency)::DECIMAL(38, 12), 4)::DOUBLE AS efficiency
    FROM ue GROUP BY ALL
  ),
  tm AS (
    SELECT date_trunc('hour', endtime) AS period, computingsite,
      round(avg(waiting_time)::DECIMAL(38, 12), 2)::DOUBLE AS avg_waiting_time,
      round(avg(execution_time)::DECIMAL(38, 12), 2)::DOUBLE AS avg_execution_time,
      round(avg(total_time)::DECIMAL(38, 12), 2)::DOUBLE AS avg_total_time,
      round(avg(transferring_time)::DECIMAL(38, 12), 2)::DOUBLE AS avg_transferring_time,
      CAST(sum(inputfilebytes) AS BIGINT) AS input_bytes, CAST(sum(outputfilebytes) AS BIGINT) AS output_bytes,
      count(DISTINCT jeditaskid) AS tasks, count(DISTINCT pandaid) AS jobs
    FROM jt GROUP BY ALL
  )
  SELECT r.*, tm.* EXCLUDE (period, computingsite)
  FROM rolled r JOIN tm ON tm.period = r.period AND tm.computingsite = r.computingsite
),
snap AS (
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
rows_ AS (SELECT *, queued + running + completed + transferring AS job_count FROM enh),
top AS (SELECT max(period) + INTERVAL 1 HOUR AS t FROM enh),
cur AS (SELECT rows_.* FROM rows_, top WHERE period = top.t - INTERVAL 1 HOUR),
pk AS (
  SELECT computingsite, avg(utilization) AS utilization_pq, avg(fullness) AS fullness_pq, avg(avg_waiting_time) AS avg_waiting_time_pq, avg(job_count) AS job_count_pq
  FROM rows_, top WHERE period >= top.t - INTERVAL 96 HOUR AND period < top.t GROUP BY computingsite
),
gl AS (
  SELECT avg(utilization) AS ug, avg(fullness) AS fg FROM snap, top
  WHERE datetime >= CAST(top.t AS DATE) - INTERVAL 7 DAY AND datetime < CAST(top.t AS DATE)
),
b AS (
  SELECT cur.*, round((utilization_pq)::DECIMAL(38, 12), 4)::DOUBLE AS utilization_hist_pq, round((fullness_pq)::DECIMAL(38, 12), 4)::DOUBLE AS fullness_hist_pq, round((avg_waiting_time_pq)::DECIMAL(38, 12), 4)::DOUBLE AS avg_waiting_time_hist_pq, round((job_count_pq)::DECIMAL(38, 12), 4)::DOUBLE AS job_count_hist_pq,
    round((ug)::DECIMAL(38, 12), 4)::DOUBLE AS utilization_hist, round((fg)::DECIMAL(38, 12), 4)::DOUBLE AS fullness_hist,
    round((avg_waiting_time_pq - cur.avg_waiting_time)::DECIMAL(38, 12), 4)::DOUBLE AS wait_diff_pq,
    round((ug - cur.utilization)::DECIMAL(38, 12), 4)::DOUBLE AS utilization_diff,
    round((fg - cur.fullness)::DECIMAL(38, 12), 4)::DOUBLE AS fullness_diff
  FROM cur JOIN pk ON pk.computingsite = cur.computingsite, gl
),
st AS (SELECT avg(efficiency) AS a_efficiency, min(efficiency) AS i_efficiency, max(efficiency) AS x_efficiency, avg(job_count) AS a_job_count, min(job_count) AS i_job_count, max(job_count) AS x_job_count, avg(wait_diff_pq) AS a_wait_diff_pq, min(wait_diff_pq) AS i_wait_diff_pq, max(wait_diff_pq) AS x_wait_diff_pq, avg(utilization_diff) AS a_utilization_diff, min(utilization_diff) AS i_utilization_diff, max(utilization_diff) AS x_utilization_diff, avg(fullness_diff) AS a_fullness_diff, min(fullness_diff) AS i_fullness_diff, max(fullness_diff) AS x_fullness_diff FROM b)
SELECT b.*, round_even(
    CASE WHEN efficiency IS NULL OR x_efficiency = i_efficiency OR x_efficiency IS NULL THEN 0.0 ELSE round_even((efficiency - a_efficiency) / (x_efficiency - i_efficiency), 3) END
  +     CASE WHEN job_count IS NULL OR x_job_count = i_job_count OR x_job_count IS NULL THEN 0.0 ELSE round_even((job_count - a_job_count) / (x_job_count - i_job_count), 3) END
  +     CASE WHEN wait_diff_pq IS NULL OR x_wait_diff_pq = i_wait_diff_pq OR x_wait_diff_pq IS NULL THEN 0.0 ELSE round_even((wait_diff_pq - a_wait_diff_pq) / (x_wait_diff_pq - i_wait_diff_pq), 3) END
  +     CASE WHEN utilization_diff IS NULL OR x_utilization_diff = i_utilization_diff OR x_utilization_diff IS NULL THEN 0.0 ELSE round_even((utilization_diff - a_utilization_diff) / (x_utilization_diff - i_utilization_diff), 3) END
  +     CASE WHEN fullness_diff IS NULL OR x_fullness_diff = i_fullness_diff OR x_fullness_diff IS NULL THEN 0.0 ELSE round_even((fullness_diff - a_fullness_diff) / (x_fullness_diff - i_fullness_diff), 3) END, 3) AS queue_weight
FROM b, st
