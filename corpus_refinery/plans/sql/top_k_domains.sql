-- The 20 non-null domains with most silver rows, ties by domain.
WITH normalized AS (
  SELECT *, regexp_replace(trim(text, ' '), '[ \t\n\x0B\f\r]+', ' ', 'g') AS cleaned_text
  FROM web_docs
),
silver AS (
  SELECT * FROM normalized
  WHERE id IS NOT NULL AND cleaned_text IS NOT NULL AND length(cleaned_text) > 200 AND int_score BETWEEN 0 AND 5
),
c AS (SELECT string_split(url, '/')[3] AS domain, count(*) AS documents FROM silver WHERE string_split(url, '/')[3] IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY documents DESC, domain) AS INTEGER) AS rank, domain, documents
FROM c ORDER BY documents DESC, domain LIMIT 20
