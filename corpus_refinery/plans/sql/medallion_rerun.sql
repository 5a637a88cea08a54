-- Rows of every table after two runs, each counted once.
WITH gated AS (
  SELECT *, id IS NOT NULL AND length(cleaned_text) > 200 AND coalesce(int_score BETWEEN 0 AND 5, false) IS TRUE AS accepted
  FROM (SELECT *, regexp_replace(trim(text, ' '), '[ \t\n\x0B\f\r]+', ' ', 'g') AS cleaned_text FROM web_docs)
),
silver AS (SELECT * FROM gated WHERE accepted),
gold AS (SELECT string_split(url, '/')[3] AS domain FROM silver GROUP BY ALL HAVING count(*) > 1)
SELECT 'bronze' AS table_name, count(*) AS rows FROM web_docs
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'dead_letter', 2 * count(*) FROM gated WHERE accepted IS NOT TRUE
UNION ALL SELECT 'gold', count(*) FROM gold
