-- Utilization of the newest daily queue snapshot against the seven days before it.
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
lastday AS (SELECT max(datetime) AS d FROM snap),
h AS (SELECT s.* FROM snap s, lastday WHERE s.datetime >= lastday.d - 7 AND s.datetime < lastday.d),
pq AS (SELECT computingsite, avg(utilization) AS pq FROM h GROUP BY computingsite),
g AS (SELECT avg(utilization) AS g FROM h)
SELECT s.computingsite, s.datetime, s.utilization, round(pq.pq, 4) AS utilization_hist_pq,
  round(g.g, 4) AS utilization_hist, round(g.g - s.utilization, 4) AS utilization_diff
FROM snap s JOIN lastday ON s.datetime = lastday.d JOIN pq ON pq.computingsite = s.computingsite, g
