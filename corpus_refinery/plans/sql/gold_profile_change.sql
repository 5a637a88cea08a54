-- Domains whose gold values differ between rows landed before 2026-06-01 and all rows.
WITH normalized AS (
  SELECT *, regexp_replace(trim(text, ' '), '[ \t\n\x0B\f\r]+', ' ', 'g') AS cleaned_text
  FROM web_docs
),
silver AS (
  SELECT * FROM normalized
  WHERE id IS NOT NULL AND cleaned_text IS NOT NULL AND length(cleaned_text) > 200 AND int_score BETWEEN 0 AND 5
),
before AS (
  SELECT string_split(url, '/')[3] AS domain, count(id) AS docs, avg(int_score) AS score FROM silver
  WHERE landed_at < TIMESTAMPTZ '2026-06-01 00:00:00+00' GROUP BY 1 HAVING count(id) > 1
),
after AS (
  SELECT string_split(url, '/')[3] AS domain, count(id) AS docs, avg(int_score) AS score FROM silver GROUP BY 1 HAVING count(id) > 1
)
SELECT coalesce(a.domain, b.domain) AS domain,
       CAST(coalesce(b.docs, 0) AS BIGINT) AS docs_before, CAST(coalesce(a.docs, 0) AS BIGINT) AS docs_after,
       b.score AS score_before, a.score AS score_after
FROM after a FULL OUTER JOIN before b ON a.domain IS NOT DISTINCT FROM b.domain
WHERE coalesce(b.docs, 0) <> coalesce(a.docs, 0) OR b.score IS DISTINCT FROM a.score
