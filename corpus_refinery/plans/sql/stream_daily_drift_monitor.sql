-- Per UTC landing day: accepted documents, their means (0.0 when none), and the minimum checks.
WITH normalized AS (
  SELECT *, regexp_replace(trim(text, ' '), '[ \t\n\x0B\f\r]+', ' ', 'g') AS cleaned_text
  FROM web_docs
),
d AS (
  SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day,
         count(*) FILTER (WHERE coalesce(id IS NOT NULL AND cleaned_text IS NOT NULL AND length(cleaned_text) > 200 AND int_score BETWEEN 0 AND 5, false)) AS documents,
         coalesce(avg(int_score) FILTER (WHERE coalesce(id IS NOT NULL AND cleaned_text IS NOT NULL AND length(cleaned_text) > 200 AND int_score BETWEEN 0 AND 5, false)), 0.0) AS avg_quality,
         coalesce(avg(length(cleaned_text)) FILTER (WHERE coalesce(id IS NOT NULL AND cleaned_text IS NOT NULL AND length(cleaned_text) > 200 AND int_score BETWEEN 0 AND 5, false)), 0.0) AS avg_char_length
  FROM normalized GROUP BY 1
)
SELECT day, documents, avg_quality, avg_char_length, avg_quality >= 2.5 AS quality_passed, avg_char_length >= 500.0 AS length_passed FROM d
