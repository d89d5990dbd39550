-- Current and historical load weights per queue at the end of the log, from the hourly
-- running-time weighted utilization of the last three and the last 96 hours.
WITH w AS (
  WITH b AS (SELECT date_trunc('hour', max(modificationtime)) + INTERVAL 1 HOUR AS t_end FROM job_status_log),
  u AS (SELECT DISTINCT * FROM job_status_log, b WHERE prodsourcelabel = 'user' AND modificationtime < b.t_end),
  act AS (SELECT DISTINCT pandaid FROM u WHERE modificationtime >= t_end - INTERVAL 97 HOUR),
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
    WHERE date_trunc('hour', iv.modificationtime) + INTERVAL 1 HOUR > b.t_end - INTERVAL 96 HOUR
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
top AS (SELECT date_trunc('hour', max(modificationtime)) + INTERVAL 1 HOUR AS t FROM job_status_log),
cur AS (
  SELECT computingsite, coalesce(avg(performance_weighted), 0.0) AS performance_weighted, coalesce(avg(capacity_weighted), 0.0) AS capacity_weighted, coalesce(avg(utilization_weighted), 0.0) AS utilization_weighted, coalesce(avg(fullness_weighted), 0.0) AS fullness_weighted, coalesce(avg(mean_wait), 0.0) AS mean_wait
  FROM w, top WHERE tend >= top.t - INTERVAL 3 HOUR AND tend < top.t GROUP BY computingsite
),
hist AS (
  SELECT computingsite, coalesce(avg(performance_weighted), 0.0) AS performance_weighted_hist, coalesce(avg(capacity_weighted), 0.0) AS capacity_weighted_hist, coalesce(avg(utilization_weighted), 0.0) AS utilization_weighted_hist, coalesce(avg(fullness_weighted), 0.0) AS fullness_weighted_hist, coalesce(avg(mean_wait), 0.0) AS mean_wait_hist
  FROM w, top WHERE tend >= top.t - INTERVAL 96 HOUR AND tend < top.t GROUP BY computingsite
),
df AS (SELECT cur.*, hist.* EXCLUDE (computingsite) FROM cur JOIN hist ON hist.computingsite = cur.computingsite),
st AS (SELECT avg(performance_weighted) AS a_performance_weighted, min(performance_weighted) AS i_performance_weighted, max(performance_weighted) AS x_performance_weighted, avg(capacity_weighted) AS a_capacity_weighted, min(capacity_weighted) AS i_capacity_weighted, max(capacity_weighted) AS x_capacity_weighted, avg(utilization_weighted) AS a_utilization_weighted, min(utilization_weighted) AS i_utilization_weighted, max(utilization_weighted) AS x_utilization_weighted, avg(fullness_weighted) AS a_fullness_weighted, min(fullness_weighted) AS i_fullness_weighted, max(fullness_weighted) AS x_fullness_weighted, avg(mean_wait) AS a_mean_wait, min(mean_wait) AS i_mean_wait, max(mean_wait) AS x_mean_wait, avg(performance_weighted_hist) AS a_performance_weighted_hist, min(performance_weighted_hist) AS i_performance_weighted_hist, max(performance_weighted_hist) AS x_performance_weighted_hist, avg(capacity_weighted_hist) AS a_capacity_weighted_hist, min(capacity_weighted_hist) AS i_capacity_weighted_hist, max(capacity_weighted_hist) AS x_capacity_weighted_hist, avg(utilization_weighted_hist) AS a_utilization_weighted_hist, min(utilization_weighted_hist) AS i_utilization_weighted_hist, max(utilization_weighted_hist) AS x_utilization_weighted_hist, avg(fullness_weighted_hist) AS a_fullness_weighted_hist, min(fullness_weighted_hist) AS i_fullness_weighted_hist, max(fullness_weighted_hist) AS x_fullness_weighted_hist, avg(mean_wait_hist) AS a_mean_wait_hist, min(mean_wait_hist) AS i_mean_wait_hist, max(mean_wait_hist) AS x_mean_wait_hist FROM df)
SELECT top.t AS datetime, df.*,
  round_even(0.0
    + CASE WHEN performance_weighted IS NULL OR x_performance_weighted = i_performance_weighted OR x_performance_weighted IS NULL THEN 0.0 ELSE round_even((performance_weighted - a_performance_weighted) / (x_performance_weighted - i_performance_weighted), 3) END
    + CASE WHEN capacity_weighted IS NULL OR x_capacity_weighted = i_capacity_weighted OR x_capacity_weighted IS NULL THEN 0.0 ELSE round_even((capacity_weighted - a_capacity_weighted) / (x_capacity_weighted - i_capacity_weighted), 3) END
    - CASE WHEN utilization_weighted IS NULL OR x_utilization_weighted = i_utilization_weighted OR x_utilization_weighted IS NULL THEN 0.0 ELSE round_even((utilization_weighted - a_utilization_weighted) / (x_utilization_weighted - i_utilization_weighted), 3) END
    - CASE WHEN fullness_weighted IS NULL OR x_fullness_weighted = i_fullness_weighted OR x_fullness_weighted IS NULL THEN 0.0 ELSE round_even((fullness_weighted - a_fullness_weighted) / (x_fullness_weighted - i_fullness_weighted), 3) END
    - CASE WHEN mean_wait IS NULL OR x_mean_wait = i_mean_wait OR x_mean_wait IS NULL THEN 0.0 ELSE round_even((mean_wait - a_mean_wait) / (x_mean_wait - i_mean_wait), 3) END, 3) AS current_weight,
  round_even(0.0
    + CASE WHEN performance_weighted_hist IS NULL OR x_performance_weighted_hist = i_performance_weighted_hist OR x_performance_weighted_hist IS NULL THEN 0.0 ELSE round_even((performance_weighted_hist - a_performance_weighted_hist) / (x_performance_weighted_hist - i_performance_weighted_hist), 3) END
    + CASE WHEN capacity_weighted_hist IS NULL OR x_capacity_weighted_hist = i_capacity_weighted_hist OR x_capacity_weighted_hist IS NULL THEN 0.0 ELSE round_even((capacity_weighted_hist - a_capacity_weighted_hist) / (x_capacity_weighted_hist - i_capacity_weighted_hist), 3) END
    - CASE WHEN utilization_weighted_hist IS NULL OR x_utilization_weighted_hist = i_utilization_weighted_hist OR x_utilization_weighted_hist IS NULL THEN 0.0 ELSE round_even((utilization_weighted_hist - a_utilization_weighted_hist) / (x_utilization_weighted_hist - i_utilization_weighted_hist), 3) END
    - CASE WHEN fullness_weighted_hist IS NULL OR x_fullness_weighted_hist = i_fullness_weighted_hist OR x_fullness_weighted_hist IS NULL THEN 0.0 ELSE round_even((fullness_weighted_hist - a_fullness_weighted_hist) / (x_fullness_weighted_hist - i_fullness_weighted_hist), 3) END
    - CASE WHEN mean_wait_hist IS NULL OR x_mean_wait_hist = i_mean_wait_hist OR x_mean_wait_hist IS NULL THEN 0.0 ELSE round_even((mean_wait_hist - a_mean_wait_hist) / (x_mean_wait_hist - i_mean_wait_hist), 3) END, 3) AS historical_weight
FROM df, st, top
