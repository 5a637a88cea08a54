-- Per shard of silver: documents, approximate tokens, and the summed first 32 bits of each row's SHA-256.
WITH normalized AS (
  SELECT *, regexp_replace(trim(text, ' '), '[ \t\n\x0B\f\r]+', ' ', 'g') AS cleaned_text
  FROM web_docs
),
silver AS (
  SELECT * FROM normalized
  WHERE id IS NOT NULL AND cleaned_text IS NOT NULL AND length(cleaned_text) > 200 AND int_score BETWEEN 0 AND 5
)
SELECT shard,
  count(*) AS documents,
  sum(len(string_split(cleaned_text, ' ')))::BIGINT AS approx_tokens,
  sum(('0x' || sha256(id || chr(10) || cleaned_text)[1:8])::BIGINT)::BIGINT AS checksum
FROM silver
GROUP BY shard
