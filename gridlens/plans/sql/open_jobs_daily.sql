-- Jobs open at the end of each day: the last log row before midnight, looked up day by day.
WITH days AS (
  SELECT CAST(unnest(generate_series(min(modificationtime)::DATE, max(modificationtime)::DATE, INTERVAL 1 DAY)) AS DATE) AS day
  FROM job_status_log
),
seen AS (
  SELECT d.day, l.*, min(modificationtime) OVER (PARTITION BY d.day, pandaid) AS first_seen,
    row_number() OVER (PARTITION BY d.day, pandaid ORDER BY modificationtime DESC,
      coalesce(list_position(['pending','defined','waiting','throttled','assigned','activated','sent',
        'starting','running','holding','merging','transferring','finished','failed','closed','cancelled'],
        jobstatus), 0) DESC, computingsite DESC, prodsourcelabel DESC NULLS LAST) AS n
  FROM days d JOIN job_status_log l ON l.modificationtime < d.day + INTERVAL 1 DAY
)
SELECT day, pandaid, computingsite, prodsourcelabel, jobstatus, modificationtime AS since, first_seen,
  CAST(epoch(day + INTERVAL 1 DAY) - epoch(modificationtime) AS BIGINT) AS state_seconds,
  CAST(epoch(day + INTERVAL 1 DAY) - epoch(first_seen) AS BIGINT) AS open_seconds
FROM seen WHERE n = 1 AND jobstatus NOT IN ('finished', 'failed', 'closed', 'cancelled')
