-- Ids in more than one landed row: rows, distinct versions, landing span.
WITH v AS (
  SELECT id, text, url, dump, date, file_path, language, language_score, token_count, score, int_score, shard, landed_at, count(*) AS c FROM web_docs WHERE id IS NOT NULL GROUP BY ALL
)
SELECT id, sum(c)::BIGINT AS rows, count(*) AS versions, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM v GROUP BY id HAVING sum(c) > 1
