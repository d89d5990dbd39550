-- Peak usage of queues: at every moment in which a job starts or a day begins, all jobs running then.
WITH log AS (SELECT DISTINCT * FROM job_status_log),
iv AS (
  SELECT *, lead(modificationtime) OVER (PARTITION BY pandaid ORDER BY modificationtime,
    coalesce(list_position(['pending','defined','waiting','throttled','assigned','activated','sent',
      'starting','running','holding','merging','transferring','finished','failed','closed','cancelled'],
      jobstatus), 0), computingsite, prodsourcelabel NULLS FIRST) AS next_time
  FROM log
),
last AS (SELECT date_trunc('day', max(modificationtime)) + INTERVAL 1 DAY AS stop FROM log),
cores AS (
  SELECT pandaid, actualcorecount FROM (SELECT *, row_number() OVER (PARTITION BY pandaid ORDER BY
      list_position(['recent', 'archive', 'active', 'waiting', 'defined'], store)) AS n FROM jobs) WHERE n = 1
),
spans AS (
  SELECT pandaid, computingsite, modificationtime AS low, coalesce(next_time, stop) AS high, coalesce(actualcorecount, 0) AS slots
  FROM iv CROSS JOIN last LEFT JOIN cores USING (pandaid) WHERE jobstatus = 'running' AND coalesce(next_time, stop) > modificationtime
),
days AS (SELECT unnest(generate_series(date_trunc('day', min(modificationtime)), max(modificationtime), INTERVAL 1 DAY)) AS day FROM log),
daily AS (
  SELECT pandaid, computingsite, day, greatest(low, day) AS low, least(high, day + INTERVAL 1 DAY) AS high, slots
  FROM spans JOIN days ON low < day + INTERVAL 1 DAY AND high > day
),
moments AS (
  SELECT m.computingsite, m.day, m.low, count(*) AS running, sum(slots) AS slots
  FROM (SELECT DISTINCT computingsite, day, low FROM daily) m
  JOIN daily d ON d.computingsite = m.computingsite AND d.day = m.day AND d.low <= m.low AND d.high > m.low
  GROUP BY ALL
),
total AS (
  SELECT computingsite, day, count(DISTINCT pandaid) AS jobs, CAST(sum(epoch(high) - epoch(low)) AS BIGINT) AS ran FROM daily GROUP BY ALL
)
SELECT computingsite, CAST(day AS DATE) AS day, any_value(jobs) AS jobs, max(running) AS peak_jobs,
  arg_min(low, (-running, low)) AS peak_time, CAST(max(slots) AS BIGINT) AS peak_slots,
  any_value((2 * ran * 10000 + 86400) // (2 * 86400)) / 10000.0 AS mean_jobs
FROM moments JOIN total USING (computingsite, day) GROUP BY computingsite, day
