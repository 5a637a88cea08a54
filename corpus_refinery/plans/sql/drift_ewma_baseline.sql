-- Per landing day: silver means and their day-by-day exponentially weighted baselines (0.3 new, 0.7 old).
WITH RECURSIVE normalized AS (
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
),
ordered AS (SELECT *, row_number() OVER (ORDER BY batch_date) AS rn FROM daily),
e AS (
  SELECT rn, batch_date, avg_quality, avg_quality AS ewma_quality, avg_char_length, avg_char_length AS ewma_char_length
  FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.rn, o.batch_date, o.avg_quality, 0.3 * o.avg_quality + 0.7 * e.ewma_quality,
         o.avg_char_length, 0.3 * o.avg_char_length + 0.7 * e.ewma_char_length
  FROM e JOIN ordered o ON o.rn = e.rn + 1
)
SELECT batch_date, avg_quality, ewma_quality, avg_char_length, ewma_char_length FROM e
