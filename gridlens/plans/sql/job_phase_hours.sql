-- One row per hour, user job, queue and phase: each hour range-joined to the intervals that
-- begin or end in it (an interval open at the end of an hour counts only where it began).
WITH log AS (SELECT DISTINCT * FROM job_status_log),
iv AS (
  SELECT *, lead(modificationtime) OVER (PARTITION BY pandaid ORDER BY modificationtime,
    coalesce(list_position(['pending','defined','waiting','throttled','assigned','activated','sent',
      'starting','running','holding','merging','transferring','finished','failed','closed','cancelled'],
      jobstatus), 0), computingsite, prodsourcelabel NULLS FIRST) AS next_time,
    jobstatus IN ('finished', 'failed', 'closed', 'cancelled') AS is_end,
    CASE WHEN jobstatus IN ('pending','defined','waiting','throttled','assigned','activated','sent','starting')
           THEN 'waiting'
         WHEN jobstatus IN ('running','holding','merging','transferring') THEN 'executing' END AS phase
  FROM log
),
b AS (SELECT date_trunc('hour', min(modificationtime)) AS lo, date_trunc('hour', max(modificationtime)) AS hi
      FROM job_status_log),
hours AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS s FROM b),
seen AS (
  SELECT h.s, iv.pandaid, iv.computingsite, iv.phase, iv.is_end, iv.jobstatus, iv.modificationtime,
    greatest(iv.modificationtime, h.s) AS cs,
    CASE WHEN iv.is_end THEN greatest(iv.modificationtime, h.s)
         ELSE least(coalesce(iv.next_time, h.s + INTERVAL 1 HOUR), h.s + INTERVAL 1 HOUR) END AS ce
  FROM iv JOIN hours h
    ON date_trunc('hour', iv.modificationtime) = h.s
    OR (NOT iv.is_end AND iv.next_time IS NOT NULL AND date_trunc('hour', iv.next_time) = h.s
        AND iv.next_time < date_trunc('hour', iv.modificationtime + INTERVAL 21 DAY) + INTERVAL 1 HOUR)
),
spans AS (
  SELECT s, pandaid, computingsite, phase, CAST(epoch(max(ce)) - epoch(min(cs)) AS BIGINT) AS duration
  FROM seen WHERE phase IS NOT NULL GROUP BY ALL
),
finals AS (
  SELECT s, pandaid, computingsite,
    arg_max(jobstatus, strftime(modificationtime, '%Y%m%d%H%M%S') || jobstatus) AS final_status
  FROM seen WHERE is_end GROUP BY ALL
),
ranked AS (
  SELECT *, max(coalesce(inputfilebytes, 0)) OVER (PARTITION BY pandaid) AS in_bytes,
    max(coalesce(outputfilebytes, 0)) OVER (PARTITION BY pandaid) AS out_bytes,
    row_number() OVER (PARTITION BY pandaid ORDER BY
      CASE store WHEN 'recent' THEN 1 WHEN 'archive' THEN 2 WHEN 'active' THEN 3 WHEN 'waiting' THEN 4
        WHEN 'defined' THEN 5 ELSE 6 END) AS rn
  FROM jobs
)
SELECT p.s AS start_time, p.s + INTERVAL 1 HOUR AS end_time, p.pandaid, p.computingsite, p.phase, p.duration,
  f.final_status, r.jeditaskid, r.produsername, r.gshare, r.resource_type, r.transformation, r.processingtype,
  r.proddblock, r.cloud, r.nucleus, r.in_bytes AS inputfilebytes, r.out_bytes AS outputfilebytes
FROM spans p
LEFT JOIN finals f ON f.s = p.s AND f.pandaid = p.pandaid AND f.computingsite = p.computingsite
JOIN ranked r ON r.pandaid = p.pandaid AND r.rn = 1 AND r.prodsourcelabel = 'user'
