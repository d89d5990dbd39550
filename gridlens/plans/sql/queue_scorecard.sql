-- Scorecard of user jobs per queue over the last day of the job records: counts, shares,
-- occupancy, waits from the log, run and wall times of finished jobs, and the queue type.
WITH b AS (SELECT date_trunc('hour', max(modificationtime)) + INTERVAL 1 HOUR AS run_at FROM jobs),
r AS (
  SELECT *, row_number() OVER (PARTITION BY pandaid ORDER BY
    CASE store WHEN 'recent' THEN 1 WHEN 'active' THEN 3 WHEN 'waiting' THEN 4 ELSE 5 END) AS rn
  FROM jobs WHERE store IN ('defined', 'waiting', 'active', 'recent')
),
j AS (
  SELECT r.* FROM r, b
  WHERE rn = 1 AND prodsourcelabel = 'user' AND modificationtime >= run_at - INTERVAL 24 HOUR AND modificationtime < run_at
    AND (store <> 'recent' OR starttime >= run_at - INTERVAL 24 HOUR)
),
c0 AS (
  SELECT computingsite,
    count(*) FILTER (WHERE jobstatus = 'running') AS running,
    count(*) FILTER (WHERE jobstatus IN ('defined', 'assigned', 'activated', 'starting')) AS queued,
    count(*) FILTER (WHERE jobstatus = 'finished') AS finished,
    count(*) FILTER (WHERE jobstatus = 'failed') AS failed,
    count(*) FILTER (WHERE jobstatus = 'transferring') AS transferring,
    count(*) FILTER (WHERE jobstatus = 'pending') AS pending,
    count(*) FILTER (WHERE jobstatus = 'assigned') AS asg,
    count(*) FILTER (WHERE jobstatus = 'activated') AS act
  FROM j GROUP BY computingsite
),
c1 AS (SELECT *, finished AS completed, running + queued + finished + transferring + pending AS total FROM c0),
c AS (SELECT *, sum(running) OVER () AS t_running, sum(queued) OVER () AS t_queued, sum(completed) OVER () AS t_completed, sum(transferring) OVER () AS t_transferring, sum(pending) OVER () AS t_pending, sum(total) OVER () AS t_total FROM c1),
o AS (
  SELECT *,
    CASE WHEN asg < act OR asg > 2 * act THEN running + 1 ELSE (running + 1) * act END AS onum,
    CASE WHEN asg < act THEN queued + 10 WHEN asg > 2 * act THEN (queued + 10) * 2 ELSE (queued + 10) * asg END AS oden
  FROM c
),
scored AS (
  SELECT computingsite, running, queued, finished, failed, transferring, pending, completed,
    CASE WHEN t_running = 0 THEN 0.0 ELSE ((2 * running * 10000 + t_running) // (2 * t_running)) / 10000.0 END AS running_share,
    CASE WHEN t_queued = 0 THEN 0.0 ELSE ((2 * queued * 10000 + t_queued) // (2 * t_queued)) / 10000.0 END AS queued_share,
    CASE WHEN t_completed = 0 THEN 0.0 ELSE ((2 * completed * 10000 + t_completed) // (2 * t_completed)) / 10000.0 END AS completed_share,
    CASE WHEN t_transferring = 0 THEN 0.0 ELSE ((2 * transferring * 10000 + t_transferring) // (2 * t_transferring)) / 10000.0 END AS transferring_share,
    CASE WHEN t_pending = 0 THEN 0.0 ELSE ((2 * pending * 10000 + t_pending) // (2 * t_pending)) / 10000.0 END AS pending_share,
    CASE WHEN t_total = 0 THEN 0.0 ELSE ((2 * total * 10000 + t_total) // (2 * t_total)) / 10000.0 END AS total_share,
    CASE WHEN act = 0 THEN 0.0 ELSE CASE WHEN oden = 0 THEN 0.0 ELSE ((2 * onum * 10000 + oden) // (2 * oden)) / 10000.0 END END AS occupancy,
    CASE WHEN completed = 0 THEN CAST(queued AS DOUBLE) ELSE ((2 * queued * 10000 + completed) // (2 * completed)) / 10000.0 END AS utilization,
    CASE WHEN running = 0 THEN CAST(queued AS DOUBLE) ELSE ((2 * queued * 10000 + running) // (2 * running)) / 10000.0 END AS fullness,
    CASE WHEN (finished + failed) = 0 THEN 0.0 ELSE ((2 * finished * 10000 + (finished + failed)) // (2 * (finished + failed))) / 10000.0 END AS efficiency
  FROM o
),
l AS (
  SELECT DISTINCT pandaid, modificationtime, jobstatus, prodsourcelabel, computingsite FROM job_status_log, b
  WHERE prodsourcelabel = 'user' AND modificationtime >= run_at - INTERVAL 24 HOUR AND modificationtime < run_at
    AND jobstatus IN ('activated', 'running')
),
wv AS (
  SELECT computingsite, jobstatus,
    CAST(epoch(modificationtime) - epoch(lag(modificationtime) OVER (PARTITION BY pandaid, computingsite
      ORDER BY modificationtime, CASE jobstatus WHEN 'activated' THEN 6 ELSE 9 END, prodsourcelabel NULLS FIRST))
      AS BIGINT) AS x
  FROM l
),
wait AS (
  SELECT computingsite, CAST((2 * sum(x) + count(x)) // (2 * count(x)) AS DOUBLE) AS mean_wait,
    CAST(max(x) AS DOUBLE) AS max_wait, CAST(min(x) AS DOUBLE) AS min_wait, round(median(x)) AS median_wait
  FROM wv WHERE jobstatus = 'running' AND x IS NOT NULL GROUP BY computingsite
),
tm AS (
  SELECT computingsite, CAST(epoch(endtime) - epoch(starttime) AS BIGINT) AS run,
    CAST(epoch(endtime) - epoch(creationtime) AS BIGINT) AS wall
  FROM j WHERE jobstatus = 'finished'
),
times AS (
  SELECT computingsite, CAST((2 * sum(run) + count(run)) // (2 * count(run)) AS DOUBLE) AS mean_run,
    round(median(run)) AS median_run,
    CAST((2 * sum(wall) + count(wall)) // (2 * count(wall)) AS DOUBLE) AS mean_wall, round(median(wall)) AS median_wall
  FROM tm WHERE run > 0 GROUP BY computingsite
)
SELECT b.run_at AS datetime, s.*, w.mean_wait, w.max_wait, w.min_wait, w.median_wait,
  t.mean_run, t.median_run, t.mean_wall, t.median_wall,
  CASE WHEN contains(s.computingsite, '_VP') THEN 'VP' WHEN contains(s.computingsite, '_TEST') THEN 'TEST'
       WHEN contains(s.computingsite, '_LAKE') THEN 'LAKE' WHEN contains(s.computingsite, '_HEP') THEN 'HEP'
       ELSE 'normal' END AS queue_type
FROM scored s JOIN wait w ON w.computingsite = s.computingsite JOIN times t ON t.computingsite = s.computingsite, b
