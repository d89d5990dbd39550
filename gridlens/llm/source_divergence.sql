-- Divergence of each source from the other sources of its language, and its most overused words.
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text
    FROM documents
), words AS (
    SELECT doc, lang, source, translate(w, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
    FROM (SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS w FROM docs)
), vocabulary AS (
    SELECT lang, term, count(*) AS lang_n FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 10
), langs AS (
    SELECT lang, count(term) AS v, coalesce(sum(lang_n), 0) AS lang_total
    FROM (SELECT DISTINCT lang FROM docs) LEFT JOIN vocabulary USING (lang) GROUP BY lang
), found AS (
    SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN vocabulary USING (lang, term) GROUP BY ALL
), sources AS (
    SELECT lang, source, coalesce(sum(n), 0) AS total
    FROM (SELECT DISTINCT lang, source FROM docs) LEFT JOIN found USING (lang, source) GROUP BY ALL
), shares AS (
    SELECT s.lang, s.source, t.term, coalesce(f.n, 0) AS n,
           (1 + 1000000000 * (coalesce(f.n, 0) + 2) // (total + 2 * v))::BIGINT AS p,
           (1 + 1000000000 * (lang_n + 2) // (lang_total + 2 * v))::BIGINT AS q
    FROM sources s JOIN langs USING (lang) JOIN vocabulary t USING (lang) LEFT JOIN found f USING (lang, source, term)
), pairs AS (
    SELECT a.lang, a.source, b.source AS item,
           coalesce((SELECT sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)) FROM shares x JOIN shares y USING (lang, term)
                     WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0)::BIGINT AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
), terms AS (
    SELECT lang, source, term AS item, ((p - q) * (p - q) // (p + q))::BIGINT AS value FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, 'pair' AS part, item, value,
       row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)::INTEGER AS rank FROM pairs
UNION ALL
SELECT * FROM (SELECT lang, source, 'term' AS part, item, value,
                      row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)::INTEGER AS rank FROM terms)
WHERE rank <= 10
