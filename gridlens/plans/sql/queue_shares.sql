-- Each queue's share of user jobs changed in the day before the end of the job records.
WITH h AS (SELECT date_trunc('hour', max(modificationtime)) + INTERVAL 1 HOUR AS at FROM jobs),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pandaid ORDER BY
    CASE store WHEN 'recent' THEN 1 WHEN 'archive' THEN 2 WHEN 'active' THEN 3 ELSE 4 END) AS rn
  FROM jobs WHERE store IN ('defined', 'active', 'recent', 'archive')
),
j AS (SELECT r.* FROM ranked r, h WHERE rn = 1 AND prodsourcelabel = 'user'
        AND modificationtime >= h.at - INTERVAL 24 HOUR AND modificationtime < h.at),
c AS (
  SELECT computingsite,
    count(*) FILTER (WHERE jobstatus = 'running') AS running,
    count(*) FILTER (WHERE jobstatus IN ('defined','assigned','activated','starting')) AS queued,
    count(*) FILTER (WHERE jobstatus IN ('finished', 'failed')) AS completed
  FROM j GROUP BY computingsite
),
c2 AS (SELECT *, running + queued + completed AS total FROM c),
t AS (SELECT sum(running) AS tr, sum(queued) AS tq, sum(completed) AS tc, sum(total) AS tt FROM c2)
SELECT computingsite, running, queued, completed, total,
  CASE WHEN tr = 0 THEN 0.0 ELSE ((2 * running * 1000000 + tr) // (2 * tr)) / 1000000.0 END AS running_share,
  CASE WHEN tq = 0 THEN 0.0 ELSE ((2 * queued * 1000000 + tq) // (2 * tq)) / 1000000.0 END AS queued_share,
  CASE WHEN tc = 0 THEN 0.0 ELSE ((2 * completed * 1000000 + tc) // (2 * tc)) / 1000000.0 END AS completed_share,
  CASE WHEN tt = 0 THEN 0.0 ELSE ((2 * total * 1000000 + tt) // (2 * tt)) / 1000000.0 END AS total_share
FROM c2, t
