-- Space per storage endpoint held by datasets that no task reads, by the rules that keep them.
WITH held AS (SELECT DISTINCT scope, name, rse FROM replicas),
sized AS (
  SELECT h.*,
    (SELECT coalesce(max(r.bytes), 0) FROM replicas r WHERE r.scope = h.scope AND r.name = h.name AND r.rse = h.rse) AS size,
    NOT EXISTS (SELECT 1 FROM task_datasets t WHERE t.type IN ('input', 'pseudo_input')
                AND regexp_replace(t.datasetname, '^.*:', '') = h.name) AS idle,
    CASE WHEN EXISTS (SELECT 1 FROM rules u WHERE u.scope = h.scope AND u.name = h.name AND u.rse_expression = h.rse
                      AND u.expires_at IS NULL) THEN 'primary'
         WHEN EXISTS (SELECT 1 FROM rules u WHERE u.scope = h.scope AND u.name = h.name AND u.rse_expression = h.rse)
         THEN 'secondary' ELSE 'tmp' END AS kind
  FROM held h
),
doc AS (SELECT body FROM feed_documents WHERE feed = 'storage' ORDER BY datetime DESC, body DESC LIMIT 1),
k AS (SELECT body, unnest(json_keys(body)) AS rse FROM doc),
space AS (
  SELECT rse, TRY_CAST(json_extract_string(body, '$."' || rse || '"."Total(storage)"') AS DOUBLE) AS total_storage,
    TRY_CAST(json_extract_string(body, '$."' || rse || '"."Free(storage)"') AS DOUBLE) AS free_storage
  FROM k
),
sums AS (
  SELECT rse, count(*) AS replicas, count(*) FILTER (idle) AS idle_replicas, sum(size)::BIGINT AS bytes,
    coalesce(sum(size) FILTER (idle), 0)::BIGINT AS idle_bytes,
    coalesce(sum(size) FILTER (idle AND kind = 'primary'), 0)::BIGINT AS idle_primary_bytes,
    coalesce(sum(size) FILTER (idle AND kind = 'secondary'), 0)::BIGINT AS idle_secondary_bytes,
    coalesce(sum(size) FILTER (idle AND kind = 'tmp'), 0)::BIGINT AS idle_tmp_bytes
  FROM sized GROUP BY rse
)
SELECT s.*, CASE WHEN bytes = 0 THEN 0.0 ELSE ((idle_bytes::HUGEINT * 20000 + bytes) // (2 * bytes::HUGEINT)) / 10000.0 END AS idle_share,
  total_storage, free_storage
FROM sums s LEFT JOIN space USING (rse)
