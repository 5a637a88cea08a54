-- Silver without the landing days whose means are below the drift minimums.
WITH gated AS (
  SELECT *, id IS NOT NULL AND length(cleaned_text) > 200 AND coalesce(int_score BETWEEN 0 AND 5, false) IS TRUE AS accepted
  FROM (SELECT *, regexp_replace(trim(text, ' '), '[ \t\n\x0B\f\r]+', ' ', 'g') AS cleaned_text FROM web_docs)
),
silver AS (SELECT * FROM gated WHERE accepted),
released AS (
  SELECT CAST(landed_at AS DATE) AS day FROM silver GROUP BY day
  HAVING avg(int_score) >= 2.5 AND avg(length(cleaned_text)) >= 500
)
SELECT id, text, url, dump, date, file_path, language, language_score, token_count, score, int_score, shard, landed_at, cleaned_text FROM silver WHERE CAST(landed_at AS DATE) IN (SELECT day FROM released)
