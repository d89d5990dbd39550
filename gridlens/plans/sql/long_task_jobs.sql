-- Jobs of finished or done analysis tasks in start order (ties by job id), from the point the
-- task's span (first start to the running latest end) reaches 80,000 seconds.
WITH tk AS (SELECT jeditaskid FROM tasks WHERE tasktype = 'anal' AND status IN ('finished', 'done')),
j AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY pandaid ORDER BY CASE store WHEN 'recent' THEN 1 ELSE 2 END) AS rn
    FROM jobs WHERE store IN ('recent', 'archive')) WHERE rn = 1
    AND (proddblock LIKE 'mc%' OR proddblock LIKE 'data%') AND raterbytes IS NOT NULL AND endtime IS NOT NULL
    AND starttime IS NOT NULL AND jeditaskid IN (SELECT jeditaskid FROM tk)
),
o AS (
  SELECT jeditaskid, pandaid, computingsite, starttime, endtime, raterbytes,
    CAST(epoch(endtime) - epoch(starttime) AS BIGINT) AS duration,
    CAST(epoch(starttime) - epoch(creationtime) AS BIGINT) AS queue_time,
    row_number() OVER w AS job_number,
    min(starttime) OVER w AS task_start,
    max(endtime) OVER w AS task_end
  FROM j WINDOW w AS (PARTITION BY jeditaskid ORDER BY starttime, pandaid
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
p AS (
  SELECT *, CAST(epoch(task_end) - epoch(task_start) AS BIGINT) AS task_span,
    duration - lag(duration) OVER q AS duration_change,
    queue_time - lag(queue_time) OVER q AS queue_time_change,
    raterbytes - lag(raterbytes) OVER q AS raterbytes_change
  FROM o WINDOW q AS (PARTITION BY jeditaskid ORDER BY starttime, pandaid)
)
SELECT jeditaskid, pandaid, computingsite, job_number, starttime, endtime, task_start, task_end,
  coalesce(task_span, 0) AS task_span, coalesce(duration, 0) AS duration, coalesce(queue_time, 0) AS queue_time,
  coalesce(raterbytes, 0) AS raterbytes, coalesce(duration_change, 0) AS duration_change,
  coalesce(queue_time_change, 0) AS queue_time_change, coalesce(raterbytes_change, 0) AS raterbytes_change,
  CAST(epoch(starttime) - epoch(task_start) AS BIGINT) AS "offset"
FROM p WHERE task_span >= 80000
