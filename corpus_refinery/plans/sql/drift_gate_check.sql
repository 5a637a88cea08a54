-- Drift report: silver means beside their minimums; a NULL mean counts as 0.0.
WITH normalized AS (
  SELECT *, regexp_replace(trim(text, ' '), '[ \t\n\x0B\f\r]+', ' ', 'g') AS cleaned_text
  FROM web_docs
),
silver AS (
  SELECT * FROM normalized
  WHERE id IS NOT NULL AND cleaned_text IS NOT NULL AND length(cleaned_text) > 200 AND int_score BETWEEN 0 AND 5
),
p AS (
  SELECT coalesce(avg(int_score), 0.0) AS q, coalesce(avg(length(cleaned_text)), 0.0) AS l FROM silver
)
SELECT 'avg_quality' AS metric, CAST(q AS DOUBLE) AS observed, 2.5 AS minimum, q >= 2.5 AS passed FROM p
UNION ALL
SELECT 'avg_char_length', CAST(l AS DOUBLE), 500.0, l >= 500.0 FROM p
