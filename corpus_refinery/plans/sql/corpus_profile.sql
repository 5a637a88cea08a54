-- Mean int_score and mean cleaned length over silver.
WITH normalized AS (
  SELECT *, regexp_replace(trim(text, ' '), '[ \t\n\x0B\f\r]+', ' ', 'g') AS cleaned_text
  FROM web_docs
),
silver AS (
  SELECT * FROM normalized
  WHERE id IS NOT NULL AND cleaned_text IS NOT NULL AND length(cleaned_text) > 200 AND int_score BETWEEN 0 AND 5
)
SELECT avg(int_score) AS avg_quality, avg(length(cleaned_text)) AS avg_char_length FROM silver
