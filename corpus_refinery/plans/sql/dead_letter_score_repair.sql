-- Rows that break only the rule on int_score, with one derived from score.
WITH gated AS (
  SELECT *, id IS NOT NULL AND length(cleaned_text) > 200 AND coalesce(int_score BETWEEN 0 AND 5, false) IS TRUE AS accepted
  FROM (SELECT *, regexp_replace(trim(text, ' '), '[ \t\n\x0B\f\r]+', ' ', 'g') AS cleaned_text FROM web_docs)
),
silver AS (SELECT * FROM gated WHERE accepted)
SELECT id, text, url, dump, date, file_path, language, language_score, token_count, score,
  CAST(floor(greatest(least(score, 5.0), 0.0) + 0.5) AS BIGINT) AS int_score, shard, landed_at, cleaned_text, int_score AS old_int_score
FROM gated
WHERE id IS NOT NULL AND length(cleaned_text) > 200 AND coalesce(int_score BETWEEN 0 AND 5, false) IS FALSE AND score IS NOT NULL AND NOT isnan(score)
