-- Domains with silver rows in both CRAWL-2023-43 and CRAWL-2024-43: counts and mean int_score in each.
WITH normalized AS (
  SELECT *, regexp_replace(trim(text, ' '), '[ \t\n\x0B\f\r]+', ' ', 'g') AS cleaned_text
  FROM web_docs
),
silver AS (
  SELECT * FROM normalized
  WHERE id IS NOT NULL AND cleaned_text IS NOT NULL AND length(cleaned_text) > 200 AND int_score BETWEEN 0 AND 5
),
g AS (
  SELECT string_split(url, '/')[3] AS domain,
         count(*) FILTER (WHERE dump = 'CRAWL-2023-43') AS docs_a,
         count(*) FILTER (WHERE dump = 'CRAWL-2024-43') AS docs_b,
         avg(int_score) FILTER (WHERE dump = 'CRAWL-2023-43') AS avg_quality_a,
         avg(int_score) FILTER (WHERE dump = 'CRAWL-2024-43') AS avg_quality_b
  FROM silver WHERE string_split(url, '/')[3] IS NOT NULL GROUP BY 1
)
SELECT domain, docs_a, docs_b, avg_quality_a, avg_quality_b, avg_quality_b - avg_quality_a AS delta
FROM g WHERE docs_a > 0 AND docs_b > 0
