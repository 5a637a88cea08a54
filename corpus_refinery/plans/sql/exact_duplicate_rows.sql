-- Per shard holding exact copies: rows, distinct rows, surplus.
WITH v AS (
  SELECT id, text, url, dump, date, file_path, language, language_score, token_count, score, int_score, shard, landed_at, count(*) AS c FROM web_docs GROUP BY ALL
)
SELECT shard, sum(c)::BIGINT AS rows, count(*) AS distinct_rows, (sum(c) - count(*))::BIGINT AS surplus_rows
FROM v GROUP BY shard HAVING sum(c) > count(*)
