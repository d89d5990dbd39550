-- Occupancy per queue from active and defined jobs changed in the day before the end of the job records.
WITH h AS (SELECT date_trunc('hour', max(modificationtime)) + INTERVAL 1 HOUR AS at FROM jobs),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pandaid ORDER BY CASE store WHEN 'active' THEN 1 ELSE 2 END) AS rn
  FROM jobs WHERE store IN ('active', 'defined')
),
j AS (SELECT r.* FROM ranked r, h WHERE rn = 1 AND modificationtime >= h.at - INTERVAL 24 HOUR AND modificationtime < h.at),
c AS (
  SELECT computingsite,
    count(*) FILTER (WHERE jobstatus = 'running') AS running,
    count(*) FILTER (WHERE jobstatus IN ('defined','assigned','activated','starting')) AS queued,
    count(*) FILTER (WHERE jobstatus = 'transferring') AS transferring,
    count(*) FILTER (WHERE jobstatus = 'assigned') AS assigned,
    count(*) FILTER (WHERE jobstatus = 'activated') AS activated
  FROM j GROUP BY computingsite
),
f AS (
  SELECT *,
    CASE WHEN assigned < activated THEN running + 1 WHEN assigned > 2 * activated THEN running + 1
         ELSE (running + 1) * activated END AS num,
    CASE WHEN assigned < activated THEN queued + 10 WHEN assigned > 2 * activated THEN 2 * (queued + 10)
         ELSE (queued + 10) * assigned END AS den
  FROM c
)
SELECT computingsite, running, queued, transferring,
  CASE WHEN activated = 0 THEN 0.0 ELSE ((2 * num * 100 + den) // (2 * den)) / 100.0 END AS occupancy
FROM f
