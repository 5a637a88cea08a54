-- Rejected rows whose id has no accepted row.
WITH gated AS (
  SELECT *, id IS NOT NULL AND length(cleaned_text) > 200 AND coalesce(int_score BETWEEN 0 AND 5, false) IS TRUE AS accepted
  FROM (SELECT *, regexp_replace(trim(text, ' '), '[ \t\n\x0B\f\r]+', ' ', 'g') AS cleaned_text FROM web_docs)
),
silver AS (SELECT * FROM gated WHERE accepted)
SELECT id, text, url, dump, date, file_path, language, language_score, token_count, score, int_score, shard, landed_at, cleaned_text FROM gated
WHERE accepted IS NOT TRUE AND NOT EXISTS (SELECT 1 FROM silver WHERE silver.id = gated.id)
