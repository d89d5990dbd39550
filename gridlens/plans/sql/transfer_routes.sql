-- Cheapest transfer routes between sites: every chain of usable hops without a repeated site, then the best.
WITH RECURSIVE doc AS (
  SELECT body FROM feed_documents WHERE feed = 'distances' ORDER BY datetime DESC, body DESC LIMIT 1
),
k AS (SELECT body, unnest(json_keys(body)) AS key FROM doc),
hops AS (
  SELECT regexp_extract(key, '^([^:]*)', 1) AS src, regexp_extract(key, '^[^:]*:(.*)$', 1) AS dest,
    CAST(json_extract_string(json_extract(body, '$."' || key || '"'), '$.closeness.latest') AS DECIMAL(28,12)) AS hop
  FROM k
),
usable AS (SELECT * FROM hops WHERE src <> dest AND hop > 0 AND hop <= 4),
routes AS (
  SELECT src, dest, hop AS cost, 1 AS hops, dest AS next_site, [src, dest] AS sites FROM usable
  UNION ALL
  SELECT r.src, u.dest, CAST(r.cost + u.hop AS DECIMAL(28,12)), r.hops + 1, r.next_site, list_append(r.sites, u.dest)
  FROM routes r JOIN usable u ON u.src = r.dest WHERE NOT list_contains(r.sites, u.dest)
)
SELECT r.src, r.dest, CAST(r.cost AS DOUBLE) AS cost, r.hops, r.next_site, CAST(u.hop AS DOUBLE) AS direct
FROM (SELECT *, row_number() OVER (PARTITION BY src, dest ORDER BY cost, hops, next_site) AS n FROM routes) r
LEFT JOIN usable u ON u.src = r.src AND u.dest = r.dest
WHERE n = 1
