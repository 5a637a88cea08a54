-- Per shard: rows whose verdict is unknown.
WITH normalized AS (
  SELECT *, regexp_replace(trim(text, ' '), '[ \t\n\x0B\f\r]+', ' ', 'g') AS cleaned_text
  FROM web_docs
)
SELECT shard, count(*) AS unknown_rows FROM normalized
WHERE (id IS NOT NULL AND cleaned_text IS NOT NULL AND length(cleaned_text) > 200 AND int_score BETWEEN 0 AND 5) IS NULL
GROUP BY 1
