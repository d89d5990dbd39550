-- Per renumbered attempt of ended analysis tasks that were re-refined: entries, start,
-- completion, seconds per state, queue time and the status by priority.
WITH reref AS (
  SELECT jeditaskid FROM tasks WHERE status IN ('finished', 'failed', 'done', 'broken', 'aborted') AND tasktype = 'anal'
    AND jeditaskid IN (SELECT jeditaskid FROM task_status_log WHERE status = 'rerefine')
),
l AS (SELECT DISTINCT jeditaskid, modificationtime, status FROM task_status_log
       WHERE jeditaskid IN (SELECT jeditaskid FROM reref)),
e AS (SELECT *, CASE WHEN status IN ('finished', 'failed', 'done', 'broken', 'aborted') THEN 1 ELSE 0 END AS is_end FROM l),
rn AS (
  SELECT jeditaskid, modificationtime, status,
    (SELECT count(*) FROM e e2 WHERE e2.jeditaskid = e.jeditaskid AND e2.is_end = 1
       AND e2.modificationtime < e.modificationtime) AS attempt,
    max(CASE WHEN is_end = 1 THEN modificationtime END) OVER (PARTITION BY jeditaskid) AS last_end,
    CAST(epoch(lead(modificationtime) OVER (PARTITION BY jeditaskid ORDER BY modificationtime, status))
      - epoch(modificationtime) AS BIGINT) AS seconds
  FROM e
),
renumbered AS (SELECT jeditaskid, modificationtime, status, attempt, seconds FROM rn WHERE modificationtime <= last_end),
rows_ AS (SELECT * FROM renumbered),
m AS (
  SELECT jeditaskid, attempt,
    min(modificationtime) FILTER (WHERE status = 'rerefine') AS rerefine_first,
    min(modificationtime) FILTER (WHERE status = 'defined') AS defined_first,
    min(modificationtime) FILTER (WHERE status = 'ready') AS ready_first,
    min(modificationtime) FILTER (WHERE status = 'scouting') AS scouting_first,
    min(modificationtime) FILTER (WHERE status = 'running') AS running_first,
    CAST(coalesce(sum(seconds) FILTER (WHERE status = 'defined'), 0) AS BIGINT) AS defined_seconds,
    CAST(coalesce(sum(seconds) FILTER (WHERE status = 'ready'), 0) AS BIGINT) AS ready_seconds,
    CAST(coalesce(sum(seconds) FILTER (WHERE status = 'scouting'), 0) AS BIGINT) AS scouting_seconds,
    CAST(coalesce(sum(seconds) FILTER (WHERE status = 'running'), 0) AS BIGINT) AS running_seconds,
    CAST(coalesce(sum(seconds) FILTER (WHERE status = 'pending'), 0) AS BIGINT) AS pending_seconds,
    CAST(coalesce(sum(seconds) FILTER (WHERE status = 'throttled'), 0) AS BIGINT) AS throttled_seconds,
    CAST(coalesce(sum(seconds) FILTER (WHERE status = 'exhausted'), 0) AS BIGINT) AS exhausted_seconds,
    max(modificationtime) FILTER (WHERE status IN ('finished', 'failed', 'done', 'broken', 'aborted')) AS completion,
    CAST(sum(seconds) FILTER (WHERE status IN ('finished', 'failed', 'done', 'broken', 'aborted')) AS BIGINT) AS time_before_next_attempt,
    CASE WHEN bool_or(status = 'finished') THEN 'finished' WHEN bool_or(status = 'failed') THEN 'failed' WHEN bool_or(status = 'done') THEN 'done' WHEN bool_or(status = 'broken') THEN 'broken' WHEN bool_or(status = 'aborted') THEN 'aborted' ELSE 'not completed' END AS prio
  FROM rows_ GROUP BY jeditaskid, attempt
),
mm AS (
  SELECT *, coalesce(scouting_first, running_first) AS attempt_start,
    CAST(epoch(coalesce(scouting_first, running_first)) - epoch(coalesce(ready_first, defined_first)) AS BIGINT)
      AS queue_time
  FROM m
)
SELECT jeditaskid, attempt AS attemptnr, rerefine_first, defined_first, ready_first, scouting_first, running_first, attempt_start, completion,
  defined_seconds, ready_seconds, scouting_seconds, running_seconds, pending_seconds, throttled_seconds, exhausted_seconds, queue_time, time_before_next_attempt, prio AS status
FROM mm
