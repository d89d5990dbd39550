-- Per task, logged attempt and status: first and last time and seconds until the task's next row.
WITH l AS (SELECT DISTINCT * FROM task_status_log),
x AS (
  SELECT *, coalesce(CAST(epoch(lead(modificationtime) OVER (PARTITION BY jeditaskid
      ORDER BY modificationtime, status, attemptnr NULLS FIRST)) - epoch(modificationtime) AS BIGINT), 0) AS secs
  FROM l
)
SELECT jeditaskid, attemptnr, status, min(modificationtime) AS first_time, max(modificationtime) AS last_time,
  CAST(sum(secs) AS BIGINT) AS seconds
FROM x GROUP BY jeditaskid, attemptnr, status
