-- Family of every task: its parents are walked one by one until they end or repeat.
WITH RECURSIVE links AS (
  SELECT t.jeditaskid AS id, p.jeditaskid AS parent
  FROM tasks t LEFT JOIN tasks p ON p.jeditaskid = t.parent_tid AND t.parent_tid <> t.jeditaskid
),
walk AS (
  SELECT id, parent, [id] AS path FROM links
  UNION ALL
  SELECT w.id, l.parent, list_append(w.path, l.id) FROM walk w JOIN links l ON l.id = w.parent WHERE NOT list_contains(w.path, w.parent)
),
tops AS (
  SELECT id, path, parent IS NOT NULL AS cyclic,
    CASE WHEN parent IS NULL THEN path[-1] ELSE list_min(path[list_position(path, parent):]) END AS root
  FROM walk WHERE parent IS NULL OR list_contains(path, parent)
),
work AS (
  SELECT jeditaskid, cpuconsumptiontime FROM (
    SELECT *, row_number() OVER (PARTITION BY pandaid ORDER BY
      list_position(['recent', 'archive', 'active', 'waiting', 'defined'], store)) AS n FROM jobs) WHERE n = 1
),
cost AS (
  SELECT root, count(*) AS family_jobs, CAST(coalesce(sum(cpuconsumptiontime), 0) AS BIGINT) AS family_cpu
  FROM work JOIN tops ON tops.id = work.jeditaskid GROUP BY root
)
SELECT id AS jeditaskid, root, list_position(path, root) - 1 AS depth, cyclic,
  count(*) OVER (PARTITION BY root) AS family_tasks, coalesce(family_jobs, 0) AS family_jobs, coalesce(family_cpu, 0) AS family_cpu
FROM tops LEFT JOIN cost USING (root)
