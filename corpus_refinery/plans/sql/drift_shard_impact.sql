-- Means of silver per shard and without that shard.
WITH gated AS (
  SELECT *, id IS NOT NULL AND length(cleaned_text) > 200 AND coalesce(int_score BETWEEN 0 AND 5, false) IS TRUE AS accepted
  FROM (SELECT *, regexp_replace(trim(text, ' '), '[ \t\n\x0B\f\r]+', ' ', 'g') AS cleaned_text FROM web_docs)
),
silver AS (SELECT * FROM gated WHERE accepted),
shards AS (SELECT shard, count(*) AS n, sum(int_score) AS score, sum(length(cleaned_text)) AS size FROM silver GROUP BY shard),
total AS (SELECT sum(n) AS n, sum(score) AS score, sum(size) AS size FROM shards)
SELECT shard, shards.n AS documents, shards.score / shards.n AS avg_quality, shards.size / shards.n AS avg_char_length,
  (total.score - shards.score) / nullif(total.n - shards.n, 0) AS quality_without,
  (total.size - shards.size) / nullif(total.n - shards.n, 0) AS char_length_without
FROM shards, total
