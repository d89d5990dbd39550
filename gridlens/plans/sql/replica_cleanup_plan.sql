-- Deletable replicas per endpoint in order of their last access, with the space they free.
WITH doc AS (SELECT datetime AS now, body FROM feed_documents WHERE feed = 'storage' ORDER BY datetime DESC, body DESC LIMIT 1),
k AS (SELECT body, unnest(json_keys(body)) AS rse FROM doc),
storage AS (
  SELECT rse, TRY_CAST(json_extract_string(json_extract(body, '$."' || rse || '"'), '$."Free(storage)"') AS DOUBLE) AS free,
    TRY_CAST(json_extract_string(json_extract(body, '$."' || rse || '"'), '$."Min space"') AS DOUBLE) AS least
  FROM k
),
held AS (
  SELECT scope, name, rse, max(coalesce(bytes, 0)) AS bytes, max(accessed_at) AS accessed_at, bool_or(state = 'AVAILABLE') AS available
  FROM replicas GROUP BY ALL
),
r AS (
  SELECT *, EXISTS (SELECT 1 FROM rules u WHERE u.scope = held.scope AND u.name = held.name AND u.rse_expression = held.rse
                    AND (u.expires_at IS NULL OR u.expires_at > (SELECT now FROM doc))) AS protected
  FROM held
),
free AS (
  SELECT * FROM r WHERE NOT protected
    AND EXISTS (SELECT 1 FROM r o WHERE o.scope = r.scope AND o.name = r.name AND o.available)
    AND (EXISTS (SELECT 1 FROM r o WHERE o.scope = r.scope AND o.name = r.name AND o.available AND o.protected)
      OR rse <> (SELECT o.rse FROM r o WHERE o.scope = r.scope AND o.name = r.name AND o.available
                 ORDER BY o.accessed_at DESC NULLS LAST, o.rse LIMIT 1))
),
placed AS (
  SELECT *, row_number() OVER w AS position, CAST(sum(bytes) OVER w AS BIGINT) AS freed_bytes FROM free
  WINDOW w AS (PARTITION BY rse ORDER BY accessed_at NULLS FIRST, scope, name)
)
SELECT rse, scope, name, position, bytes, accessed_at, freed_bytes, free + freed_bytes - bytes < least AS needed
FROM placed LEFT JOIN storage USING (rse)
