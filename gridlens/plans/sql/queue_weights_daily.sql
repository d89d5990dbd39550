-- Daily queue weight of the last day of the log: queue snapshots with the day's catalogue,
-- per-queue and global baselines of the week before, and a normalized composite score.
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
    c.corepower, c.corecount, c.region, s.queued + s.running + s.completed AS jobs
  FROM snap s ASOF JOIN cat c ON s.computingsite = c.queue AND s.datetime >= c.day
),
lastday AS (SELECT max(datetime) AS last FROM es),
cur AS (SELECT es.* FROM es, lastday WHERE datetime = last),
hist AS (SELECT es.* FROM es, lastday WHERE datetime >= last - INTERVAL 6 DAY AND datetime <= last),
pk AS (SELECT computingsite, avg(utilization) AS utilization_pq, avg(fullness) AS fullness_pq, avg(mean_wait) AS mean_wait_pq, avg(jobs) AS jobs_pq FROM hist GROUP BY computingsite),
gl AS (SELECT avg(utilization) AS utilization_g, avg(fullness) AS fullness_g, avg(mean_wait) AS mean_wait_g, avg(jobs) AS jobs_g FROM hist),
b AS (
  SELECT cur.*,
    round((utilization_pq)::DECIMAL(38, 12), 4)::DOUBLE AS utilization_hist_pq, round((utilization_g)::DECIMAL(38, 12), 4)::DOUBLE AS utilization_hist, round((utilization_pq - cur.utilization)::DECIMAL(38, 12), 4)::DOUBLE AS utilization_diff_pq, round((utilization_g - cur.utilization)::DECIMAL(38, 12), 4)::DOUBLE AS utilization_diff,
    round((fullness_pq)::DECIMAL(38, 12), 4)::DOUBLE AS fullness_hist_pq, round((fullness_g)::DECIMAL(38, 12), 4)::DOUBLE AS fullness_hist, round((fullness_pq - cur.fullness)::DECIMAL(38, 12), 4)::DOUBLE AS fullness_diff_pq, round((fullness_g - cur.fullness)::DECIMAL(38, 12), 4)::DOUBLE AS fullness_diff,
    round((mean_wait_pq)::DECIMAL(38, 12), 4)::DOUBLE AS mean_wait_hist_pq, round((mean_wait_g)::DECIMAL(38, 12), 4)::DOUBLE AS mean_wait_hist, round((mean_wait_pq - cur.mean_wait)::DECIMAL(38, 12), 4)::DOUBLE AS mean_wait_diff_pq, round((mean_wait_g - cur.mean_wait)::DECIMAL(38, 12), 4)::DOUBLE AS mean_wait_diff,
    round((jobs_pq)::DECIMAL(38, 12), 4)::DOUBLE AS jobs_hist_pq, round((jobs_g)::DECIMAL(38, 12), 4)::DOUBLE AS jobs_hist, round((jobs_pq - cur.jobs)::DECIMAL(38, 12), 4)::DOUBLE AS jobs_diff_pq, round((jobs_g - cur.jobs)::DECIMAL(38, 12), 4)::DOUBLE AS jobs_diff
  FROM cur JOIN pk ON pk.computingsite = cur.computingsite, gl
),
st AS (SELECT avg(efficiency) AS a_efficiency, min(efficiency) AS i_efficiency, max(efficiency) AS x_efficiency, avg(jobs) AS a_jobs, min(jobs) AS i_jobs, max(jobs) AS x_jobs, avg(mean_wait_diff_pq) AS a_mean_wait_diff_pq, min(mean_wait_diff_pq) AS i_mean_wait_diff_pq, max(mean_wait_diff_pq) AS x_mean_wait_diff_pq, avg(utilization_diff) AS a_utilization_diff, min(utilization_diff) AS i_utilization_diff, max(utilization_diff) AS x_utilization_diff, avg(fullness_diff) AS a_fullness_diff, min(fullness_diff) AS i_fullness_diff, max(fullness_diff) AS x_fullness_diff FROM b)
SELECT b.*, round_even(
    CASE WHEN efficiency IS NULL OR x_efficiency = i_efficiency OR x_efficiency IS NULL THEN 0.0 ELSE round_even((efficiency - a_efficiency) / (x_efficiency - i_efficiency), 3) END
  +     CASE WHEN jobs IS NULL OR x_jobs = i_jobs OR x_jobs IS NULL THEN 0.0 ELSE round_even((jobs - a_jobs) / (x_jobs - i_jobs), 3) END
  +     CASE WHEN mean_wait_diff_pq IS NULL OR x_mean_wait_diff_pq = i_mean_wait_diff_pq OR x_mean_wait_diff_pq IS NULL THEN 0.0 ELSE round_even((mean_wait_diff_pq - a_mean_wait_diff_pq) / (x_mean_wait_diff_pq - i_mean_wait_diff_pq), 3) END
  +     CASE WHEN utilization_diff IS NULL OR x_utilization_diff = i_utilization_diff OR x_utilization_diff IS NULL THEN 0.0 ELSE round_even((utilization_diff - a_utilization_diff) / (x_utilization_diff - i_utilization_diff), 3) END
  +     CASE WHEN fullness_diff IS NULL OR x_fullness_diff = i_fullness_diff OR x_fullness_diff IS NULL THEN 0.0 ELSE round_even((fullness_diff - a_fullness_diff) / (x_fullness_diff - i_fullness_diff), 3) END, 3) AS queue_weight
FROM b, st
