-- Hourly transferring jobs per queue and nucleus: each hour range-joined to the rows it can see.
WITH log AS (SELECT DISTINCT * FROM job_status_log),
iv AS (
  SELECT *, lead(modificationtime) OVER (PARTITION BY pandaid ORDER BY modificationtime,
    coalesce(list_position(['pending','defined','waiting','throttled','assigned','activated','sent',
      'starting','running','holding','merging','transferring','finished','failed','closed','cancelled'],
      jobstatus), 0), computingsite, prodsourcelabel NULLS FIRST) AS next_time
  FROM log
),
b AS (SELECT date_trunc('hour', min(modificationtime)) AS lo, date_trunc('hour', max(modificationtime)) AS hi
      FROM job_status_log),
hours AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS s FROM b),
seen AS (
  SELECT h.s, iv.pandaid, iv.computingsite,
    epoch(least(coalesce(iv.next_time, h.s + INTERVAL 1 HOUR), h.s + INTERVAL 1 HOUR))
      - epoch(greatest(iv.modificationtime, h.s)) AS clipped,
    epoch(least(coalesce(iv.next_time, h.s + INTERVAL 1 HOUR), h.s + INTERVAL 1 HOUR))
      - epoch(iv.modificationtime) AS total
  FROM iv JOIN hours h
    ON iv.modificationtime >= h.s - INTERVAL 4 DAY AND iv.modificationtime < h.s + INTERVAL 1 HOUR
  WHERE iv.jobstatus = 'transferring'
    AND (iv.modificationtime >= h.s OR iv.next_time >= h.s OR iv.next_time IS NULL)
),
per_job AS (SELECT s, computingsite, pandaid, avg(clipped) AS d, avg(total) AS td FROM seen GROUP BY ALL),
ranked AS (
  SELECT pandaid, nucleus, row_number() OVER (PARTITION BY pandaid ORDER BY
    CASE store WHEN 'recent' THEN 1 WHEN 'archive' THEN 2 WHEN 'active' THEN 3 WHEN 'waiting' THEN 4
      WHEN 'defined' THEN 5 ELSE 6 END) AS rn
  FROM jobs
)
SELECT s AS start_time, s + INTERVAL 1 HOUR AS end_time, computingsite, coalesce(r.nucleus, 'undefined') AS nucleus,
  count(DISTINCT p.pandaid) AS jobs, round(avg(d)) AS mean_duration, round(avg(td)) AS mean_total_duration
FROM per_job p LEFT JOIN ranked r ON r.pandaid = p.pandaid AND r.rn = 1
GROUP BY ALL
