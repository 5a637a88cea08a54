-- Per language tag of silver: documents, mean language score, mean int_score.
WITH normalized AS (
  SELECT *, regexp_replace(trim(text, ' '), '[ \t\n\x0B\f\r]+', ' ', 'g') AS cleaned_text
  FROM web_docs
),
silver AS (
  SELECT * FROM normalized
  WHERE id IS NOT NULL AND cleaned_text IS NOT NULL AND length(cleaned_text) > 200 AND int_score BETWEEN 0 AND 5
)
SELECT language, count(*) AS documents, avg(language_score) AS avg_language_score, avg(int_score) AS avg_quality FROM silver GROUP BY 1
