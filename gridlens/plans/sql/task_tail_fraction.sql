-- Long analysis tasks: span of the jobs numbered at least 4/5 of the count, and its share of the whole span.
WITH b AS (SELECT date_trunc('hour', min(modificationtime)) AS lo,
             date_trunc('hour', max(modificationtime)) + INTERVAL 1 HOUR AS hi FROM tasks),
t AS (SELECT jeditaskid FROM tasks, b WHERE tasktype = 'anal' AND status IN ('finished', 'done')
        AND modificationtime >= lo AND modificationtime < hi),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pandaid ORDER BY CASE store WHEN 'recent' THEN 1 ELSE 2 END) AS rn
  FROM jobs WHERE store IN ('recent', 'archive')
),
j AS (SELECT jeditaskid, pandaid, starttime, endtime FROM ranked
      WHERE rn = 1 AND (proddblock LIKE 'mc%' OR proddblock LIKE 'data%')
        AND jeditaskid IN (SELECT jeditaskid FROM t)),
num AS (SELECT *, row_number() OVER (PARTITION BY jeditaskid ORDER BY starttime ASC NULLS LAST, pandaid) AS k,
          count(*) OVER (PARTITION BY jeditaskid) AS n FROM j),
agg AS (
  SELECT jeditaskid, max(n) AS n,
    CAST(epoch(max(endtime)) - epoch(min(starttime)) AS BIGINT) AS span,
    CAST(epoch(max(endtime) FILTER (WHERE k * 5 >= 4 * n)) - epoch(min(starttime) FILTER (WHERE k * 5 >= 4 * n)) AS BIGINT) AS tail
  FROM num GROUP BY jeditaskid
)
SELECT jeditaskid, CAST(span AS DOUBLE) AS all_jobs_duration, n AS max_job_number,
  CAST(tail AS DOUBLE) AS last_20percent_jobs_duration,
  ((2 * tail * 100 + span) // (2 * span)) / 100.0 AS fraction_of_jobs_time
FROM agg WHERE span IS NOT NULL AND span >= 86400 AND tail IS NOT NULL
