-- Papers per conference by each paper's first publication entry, with the newest conference document.
WITH p AS (
  SELECT unnest(json_extract(body, '$.hits.hits[*]')) AS paper FROM feed_documents WHERE feed = 'papers'
),
r AS (
  SELECT json_extract_string(paper, '$.metadata.publication_info[0].conference_record."$ref"') AS url FROM p
),
c AS (SELECT url, count(*) AS n_papers FROM r WHERE url IS NOT NULL GROUP BY url),
cd AS (
  SELECT url, body, row_number() OVER (PARTITION BY url ORDER BY datetime DESC, body DESC) AS rn
  FROM feed_documents WHERE feed = 'conference'
)
SELECT c.url, c.n_papers,
  coalesce(json_extract_string(cd.body, '$.metadata.series[0].name'), '') AS series,
  TRY_CAST(json_extract_string(cd.body, '$.metadata.series[0].number') AS BIGINT) AS number,
  coalesce(json_extract_string(cd.body, '$.metadata.titles[0].title'), '') AS title,
  coalesce(json_extract_string(cd.body, '$.metadata.acronyms[0]'), '') AS acronym,
  coalesce(json_extract_string(cd.body, '$.metadata.opening_date'), '') AS opening_date,
  coalesce(json_extract_string(cd.body, '$.metadata.closing_date'), '') AS closing_date
FROM c LEFT JOIN cd ON cd.url = c.url AND cd.rn = 1
