-- Each job state change with its neighbouring changes, ordered by time, lifecycle rank, queue, label.
WITH log AS (SELECT DISTINCT * FROM job_status_log),
o AS (
  SELECT *,
    lag(modificationtime) OVER w AS prev_time,
    lead(modificationtime) OVER w AS next_time
  FROM log
  WINDOW w AS (PARTITION BY pandaid ORDER BY modificationtime,
    coalesce(list_position(['pending','defined','waiting','throttled','assigned','activated','sent',
      'starting','running','holding','merging','transferring','finished','failed','closed','cancelled'],
      jobstatus), 0), computingsite, prodsourcelabel NULLS FIRST)
)
SELECT pandaid, modificationtime, jobstatus, computingsite, prodsourcelabel, prev_time, next_time,
  CAST(epoch(modificationtime) - epoch(prev_time) AS BIGINT) AS seconds_from_prev,
  CAST(epoch(next_time) - epoch(modificationtime) AS BIGINT) AS seconds_to_next
FROM o
