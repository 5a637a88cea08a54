-- Rejected rows that pass the gate once the minimum length is lowered to 100.
WITH normalized AS (
  SELECT *, regexp_replace(trim(text, ' '), '[ \t\n\x0B\f\r]+', ' ', 'g') AS cleaned_text
  FROM web_docs
)
SELECT id, text, url, dump, date, file_path, language, language_score, token_count, score, int_score, shard, landed_at, cleaned_text FROM normalized
WHERE NOT coalesce(id IS NOT NULL AND cleaned_text IS NOT NULL AND length(cleaned_text) > 200 AND int_score BETWEEN 0 AND 5, false)
  AND id IS NOT NULL AND cleaned_text IS NOT NULL AND length(cleaned_text) > 100 AND int_score BETWEEN 0 AND 5
