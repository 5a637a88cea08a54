-- Distinct accepted versions, each with the next landing time of an accepted version of its id.
WITH normalized AS (
  SELECT *, regexp_replace(trim(text, ' '), '[ \t\n\x0B\f\r]+', ' ', 'g') AS cleaned_text
  FROM web_docs
),
silver AS (
  SELECT * FROM normalized
  WHERE id IS NOT NULL AND cleaned_text IS NOT NULL AND length(cleaned_text) > 200 AND int_score BETWEEN 0 AND 5
),
versions AS (
  SELECT DISTINCT id, text, url, dump, date, file_path, language, language_score, token_count, score, int_score, shard, landed_at, cleaned_text FROM silver
),
times AS (
  SELECT id, landed_at, lead(landed_at) OVER (PARTITION BY id ORDER BY landed_at) AS valid_to
  FROM (SELECT DISTINCT id, landed_at FROM versions WHERE landed_at IS NOT NULL)
)
SELECT v.*, t.valid_to FROM versions v LEFT JOIN times t ON v.id = t.id AND v.landed_at = t.landed_at
