-- Per landing day: silver means beside the mean of the previous seven landing days.
WITH normalized AS (
  SELECT *, regexp_replace(trim(text, ' '), '[ \t\n\x0B\f\r]+', ' ', 'g') AS cleaned_text
  FROM web_docs
),
silver AS (
  SELECT * FROM normalized
  WHERE id IS NOT NULL AND cleaned_text IS NOT NULL AND length(cleaned_text) > 200 AND int_score BETWEEN 0 AND 5
),
daily AS (
  SELECT CAST(timezone('UTC', landed_at) AS DATE) AS batch_date, count(*) AS documents,
         avg(int_score) AS avg_quality, avg(length(cleaned_text)) AS avg_char_length
  FROM silver GROUP BY 1
)
SELECT batch_date, documents, avg_quality, avg_char_length,
       avg(avg_quality) OVER w AS baseline_quality,
       avg(avg_char_length) OVER w AS baseline_char_length
FROM daily
WINDOW w AS (ORDER BY batch_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
