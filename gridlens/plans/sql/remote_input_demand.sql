-- Demand per dataset and site, with the closest site that holds an available copy.
WITH newest AS (
  SELECT feed, body FROM feed_documents QUALIFY row_number() OVER (PARTITION BY feed ORDER BY datetime DESC, body DESC) = 1
),
q AS (SELECT body, unnest(json_keys(body)) AS queue FROM newest WHERE feed = 'queues'),
queue_sites AS (SELECT queue AS computingsite, json_extract_string(json_extract(body, '$."' || queue || '"'), '$.atlas_site') AS site FROM q),
s AS (SELECT body, unnest(json_keys(body)) AS site FROM newest WHERE feed = 'sites'),
listed AS (SELECT site, json_extract(json_extract(body, '$."' || site || '"'), '$.ddmendpoints') AS e FROM s),
endpoints AS (
  SELECT rse, min(site) AS site FROM (
    SELECT site, unnest(CASE json_type(e) WHEN 'ARRAY' THEN json_extract_string(e, '$[*]') WHEN 'OBJECT' THEN json_keys(e) ELSE [] END) AS rse
    FROM listed) GROUP BY rse
),
d AS (SELECT body, unnest(json_keys(body)) AS key FROM newest WHERE feed = 'distances'),
edges AS (
  SELECT regexp_extract(key, '^([^:]*)', 1) AS src, regexp_extract(key, '^[^:]*:(.*)$', 1) AS dest,
    CAST(json_extract_string(json_extract(body, '$."' || key || '"'), '$.closeness.latest') AS DOUBLE) AS closeness FROM d
),
holders AS (SELECT DISTINCT name AS dataset, site AS holder FROM replicas JOIN endpoints USING (rse) WHERE state = 'AVAILABLE'),
work AS (
  SELECT pandaid, computingsite, starttime, proddblock, max(coalesce(inputfilebytes, 0)) OVER (PARTITION BY pandaid) AS bytes
  FROM jobs QUALIFY row_number() OVER (PARTITION BY pandaid ORDER BY
    list_position(['recent', 'archive', 'active', 'waiting', 'defined'], store)) = 1
),
demand AS (
  SELECT regexp_extract(proddblock, '([^:]*)$', 1) AS dataset, site, count(*) AS jobs, CAST(sum(bytes) AS BIGINT) AS input_bytes
  FROM work JOIN queue_sites USING (computingsite) WHERE starttime IS NOT NULL AND proddblock IS NOT NULL AND site IS NOT NULL GROUP BY ALL
),
near AS (
  SELECT m.dataset, m.site, h.holder, CASE WHEN h.holder = m.site THEN -1 ELSE e.closeness END AS closeness
  FROM demand m JOIN holders h USING (dataset) LEFT JOIN edges e ON e.src = h.holder AND e.dest = m.site
),
best AS (
  SELECT dataset, site, count(*) AS holders, bool_or(holder = site) AS held,
    arg_min(holder, (closeness, holder)) FILTER (WHERE closeness IS NOT NULL) AS source_site, min(closeness) AS closeness
  FROM near GROUP BY ALL
)
SELECT dataset, site, jobs, input_bytes, coalesce(holders, 0) AS holders, coalesce(held, false) AS "local", source_site,
  CASE WHEN held THEN 0.0 ELSE closeness END AS closeness
FROM demand LEFT JOIN best USING (dataset, site)
