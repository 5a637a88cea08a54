-- Rows per UTC landing hour with accepted and rejected counts.
WITH normalized AS (
  SELECT *, regexp_replace(trim(text, ' '), '[ \t\n\x0B\f\r]+', ' ', 'g') AS cleaned_text
  FROM web_docs
),
h AS (
  SELECT date_trunc('hour', timezone('UTC', landed_at)) AS window_start, count(*) AS rows,
         count(*) FILTER (WHERE coalesce(id IS NOT NULL AND cleaned_text IS NOT NULL AND length(cleaned_text) > 200 AND int_score BETWEEN 0 AND 5, false)) AS accepted
  FROM normalized GROUP BY 1
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, rows, accepted, rows - accepted AS rejected FROM h
