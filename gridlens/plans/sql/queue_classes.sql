-- Grid queues classed by their mean utilization, wait and capacity of the last four hours
-- against the quartiles of all hourly rows of the last week.
WITH w AS (
  WITH b AS (SELECT date_trunc('hour', max(modificationtime)) + INTERVAL 1 HOUR AS t_end FROM job_status_log),
  u AS (SELECT DISTINCT * FROM job_status_log, b WHERE prodsourcelabel = 'user' AND modificationtime < b.t_end),
  act AS (SELECT DISTINCT pandaid FROM u WHERE modificationtime >= t_end - INTERVAL 169 HOUR),
  iv AS (
    SELECT pandaid, computingsite, jobstatus, modificationtime,
      lead(modificationtime) OVER (PARTITION BY pandaid ORDER BY modificationtime,
        coalesce(list_position(['pending','defined','waiting','throttled','assigned','activated','sent',
          'starting','running','holding','merging','transferring','finished','failed','closed','cancelled'],
          jobstatus), 0), computingsite, prodsourcelabel NULLS FIRST) AS next_time
    FROM (SELECT pandaid, modificationtime, jobstatus, prodsourcelabel, computingsite FROM u
          WHERE pandaid IN (SELECT pandaid FROM act))
  ),
  tends AS (
    SELECT DISTINCT iv.pandaid, date_trunc('hour', iv.modificationtime) + INTERVAL 1 HOUR AS tend
    FROM iv, b
    WHERE date_trunc('hour', iv.modificationtime) + INTERVAL 1 HOUR > b.t_end - INTERVAL 168 HOUR
      AND date_trunc('hour', iv.modificationtime) + INTERVAL 1 HOUR <= b.t_end
  ),
  pairs AS (
    SELECT t.tend, iv.*,
      CASE WHEN iv.jobstatus IN ('finished','failed','closed','cancelled') THEN 0
           ELSE CAST(epoch(least(coalesce(iv.next_time, t.tend), t.tend)) - epoch(iv.modificationtime) AS BIGINT) END AS secs
    FROM tends t JOIN iv ON iv.pandaid = t.pandaid AND iv.modificationtime < t.tend
  ),
  per_job AS (
    SELECT tend, pandaid,
      arg_max(computingsite, strftime(modificationtime, '%Y%m%d%H%M%S') || jobstatus) AS computingsite,
      min(modificationtime) FILTER (WHERE jobstatus IN ('pending','defined','activated','sent','starting','assigned'))
        AS f_queued,
      min(modificationtime) FILTER (WHERE jobstatus = 'running') AS f_running,
      min(modificationtime) FILTER (WHERE jobstatus = 'holding') AS f_holding,
      min(modificationtime) FILTER (WHERE jobstatus = 'merging') AS f_merging,
      min(modificationtime) FILTER (WHERE jobstatus = 'transferring') AS f_transferring,
      min(modificationtime) FILTER (WHERE jobstatus = 'finished') AS f_finished,
      min(modificationtime) FILTER (WHERE jobstatus = 'failed') AS f_failed,
      min(modificationtime) FILTER (WHERE jobstatus = 'closed') AS f_closed,
      min(modificationtime) FILTER (WHERE jobstatus = 'cancelled') AS f_cancelled,
      coalesce(sum(secs) FILTER (WHERE jobstatus = 'running'), 0) AS run,
      coalesce(sum(secs) FILTER (WHERE jobstatus IN ('activated','sent','starting')), 0) AS wait,
      coalesce(sum(secs) FILTER (WHERE jobstatus = 'holding'), 0) AS holding,
      coalesce(sum(secs) FILTER (WHERE jobstatus = 'merging'), 0) AS merging,
      coalesce(sum(secs) FILTER (WHERE jobstatus = 'transferring'), 0) AS transferring
    FROM pairs GROUP BY tend, pandaid
  ),
  fl AS (
    SELECT *, CASE WHEN f_queued >= tend - INTERVAL 1 HOUR THEN 1 ELSE 0 END AS fl_queued, CASE WHEN f_running >= tend - INTERVAL 1 HOUR THEN 1 ELSE 0 END AS fl_running, CASE WHEN f_holding >= tend - INTERVAL 1 HOUR THEN 1 ELSE 0 END AS fl_holding, CASE WHEN f_merging >= tend - INTERVAL 1 HOUR THEN 1 ELSE 0 END AS fl_merging, CASE WHEN f_transferring >= tend - INTERVAL 1 HOUR THEN 1 ELSE 0 END AS fl_transferring, CASE WHEN f_finished >= tend - INTERVAL 1 HOUR THEN 1 ELSE 0 END AS fl_finished, CASE WHEN f_failed >= tend - INTERVAL 1 HOUR THEN 1 ELSE 0 END AS fl_failed, CASE WHEN f_closed >= tend - INTERVAL 1 HOUR THEN 1 ELSE 0 END AS fl_closed, CASE WHEN f_cancelled >= tend - INTERVAL 1 HOUR THEN 1 ELSE 0 END AS fl_cancelled
    FROM per_job
  ),
  q AS (
    SELECT tend - INTERVAL 1 HOUR AS tstart, tend, computingsite,
      CAST(sum(fl_queued) AS BIGINT) AS queued, CAST(sum(fl_queued * run) AS BIGINT) AS queued_weighted,
      CAST(sum(fl_running) AS BIGINT) AS running, CAST(sum(fl_running * run) AS BIGINT) AS running_weighted,
      CAST(sum(fl_holding) AS BIGINT) AS holding, CAST(sum(fl_holding * run) AS BIGINT) AS holding_weighted,
      CAST(sum(fl_merging) AS BIGINT) AS merging, CAST(sum(fl_merging * run) AS BIGINT) AS merging_weighted,
      CAST(sum(fl_transferring) AS BIGINT) AS transferring, CAST(sum(fl_transferring * run) AS BIGINT) AS transferring_weighted,
      CAST(sum(fl_finished) AS BIGINT) AS finished, CAST(sum(fl_finished * run) AS BIGINT) AS finished_weighted,
      CAST(sum(fl_failed) AS BIGINT) AS failed, CAST(sum(fl_failed * run) AS BIGINT) AS failed_weighted,
      CAST(sum(fl_closed) AS BIGINT) AS closed, CAST(sum(fl_closed * run) AS BIGINT) AS closed_weighted,
      CAST(sum(fl_cancelled) AS BIGINT) AS cancelled, CAST(sum(fl_cancelled * run) AS BIGINT) AS cancelled_weighted,
      round(avg(wait)) AS mean_wait, round(quantile_cont(wait, 0.5)) AS median_wait,
      round(quantile_cont(wait, 0.25)) AS low_wait, round(quantile_cont(wait, 0.75)) AS high_wait,
      round(avg(run)) AS mean_run, round(quantile_cont(run, 0.5)) AS median_run,
      round(quantile_cont(run, 0.25)) AS low_run, round(quantile_cont(run, 0.75)) AS high_run,
      round(avg(holding)) AS mean_holding, round(quantile_cont(holding, 0.5)) AS median_holding,
      round(quantile_cont(holding, 0.25)) AS low_holding, round(quantile_cont(holding, 0.75)) AS high_holding,
      round(avg(merging)) AS mean_merging, round(quantile_cont(merging, 0.5)) AS median_merging,
      round(quantile_cont(merging, 0.25)) AS low_merging, round(quantile_cont(merging, 0.75)) AS high_merging,
      round(avg(transferring)) AS mean_transferring, round(quantile_cont(transferring, 0.5)) AS median_transferring,
      round(quantile_cont(transferring, 0.25)) AS low_transferring, round(quantile_cont(transferring, 0.75)) AS high_transferring,
      count(*) AS capacity, CAST(sum(run) AS BIGINT) AS capacity_weighted
    FROM fl GROUP BY tend, computingsite
  ),
  r AS (
    SELECT *, running + holding + merging + transferring AS executing,
      finished + failed + closed + cancelled AS completed,
      running_weighted + holding_weighted + merging_weighted + transferring_weighted AS executing_weighted,
      finished_weighted + failed_weighted + closed_weighted + cancelled_weighted AS completed_weighted
    FROM q
  )
  SELECT *,
    CASE WHEN completed = 0 THEN NULL ELSE ((2 * queued * 100 + completed) // (2 * completed)) / 100.0 END AS utilization,
    CASE WHEN executing = 0 THEN NULL ELSE ((2 * queued * 100 + executing) // (2 * executing)) / 100.0 END AS fullness,
    CASE WHEN completed = 0 THEN NULL ELSE ((2 * finished * 100 + completed) // (2 * completed)) / 100.0 END AS efficiency,
    CASE WHEN executing = 0 THEN NULL ELSE ((2 * finished * 100 + executing) // (2 * executing)) / 100.0 END AS performance,
    CASE WHEN completed_weighted = 0 THEN NULL ELSE ((2 * queued_weighted * 100 + completed_weighted) // (2 * completed_weighted)) / 100.0 END AS utilization_weighted,
    CASE WHEN executing_weighted = 0 THEN NULL ELSE ((2 * queued_weighted * 100 + executing_weighted) // (2 * executing_weighted)) / 100.0 END AS fullness_weighted,
    CASE WHEN completed_weighted = 0 THEN NULL ELSE ((2 * finished_weighted * 100 + completed_weighted) // (2 * completed_weighted)) / 100.0 END AS efficiency_weighted,
    CASE WHEN executing_weighted = 0 THEN NULL ELSE ((2 * completed_weighted * 100 + executing_weighted) // (2 * executing_weighted)) / 100.0 END AS performance_weighted
  FROM r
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
top AS (SELECT date_trunc('hour', max(modificationtime)) + INTERVAL 1 HOUR AS t FROM job_status_log),
grid AS (
  SELECT w.* FROM w ASOF JOIN cat c ON w.computingsite = c.queue AND CAST(w.tstart AS DATE) >= c.day
  WHERE c.cric_resource_type = 'GRID'
),
recent AS (
  SELECT computingsite, avg(utilization) AS utilization, avg(mean_wait) AS mean_wait, avg(capacity) AS capacity
  FROM grid, top WHERE tend >= top.t - INTERVAL 4 HOUR AND tend < top.t GROUP BY computingsite
),
week AS (
  SELECT avg(utilization) AS utilization_mean, quantile_cont(utilization, 0.25) AS utilization_q1, quantile_cont(utilization, 0.5) AS utilization_median, quantile_cont(utilization, 0.75) AS utilization_q3,
    avg(mean_wait) AS mean_wait_mean, quantile_cont(mean_wait, 0.25) AS mean_wait_q1, quantile_cont(mean_wait, 0.5) AS mean_wait_median, quantile_cont(mean_wait, 0.75) AS mean_wait_q3,
    avg(capacity) AS capacity_mean, quantile_cont(capacity, 0.25) AS capacity_q1, quantile_cont(capacity, 0.5) AS capacity_median, quantile_cont(capacity, 0.75) AS capacity_q3
  FROM grid, top WHERE tend >= top.t - INTERVAL 7 DAY AND tend < top.t
),
c AS (
  SELECT recent.*, week.*,
    CASE WHEN utilization > 0 AND utilization <= utilization_q1 THEN 1
         WHEN utilization > utilization_q1 AND utilization <= utilization_median THEN 0 ELSE -1 END AS utilization_class,
    CASE WHEN mean_wait > 0 AND mean_wait <= mean_wait_q1 THEN 1
         WHEN mean_wait > mean_wait_q1 AND mean_wait <= mean_wait_median THEN 0 ELSE -1 END AS wait_class,
    CASE WHEN capacity >= capacity_median THEN 1 WHEN capacity >= capacity_q1 THEN 0 ELSE -1 END AS capacity_class
  FROM recent, week
)
SELECT top.t AS datetime, c.*, CAST(sign(utilization_class + wait_class) AS INTEGER) AS class
FROM c, top
