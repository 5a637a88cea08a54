-- Per landed shard: rows, summed UTF-8 bytes of text, and the manifest's listed byte size.
WITH listed AS (SELECT DISTINCT shard, byte_size FROM shard_manifest)
SELECT w.shard, count(*) AS rows, CAST(sum(octet_length(encode(w.text))) AS BIGINT) AS text_bytes, l.byte_size AS listed_bytes
FROM web_docs w LEFT JOIN listed l ON l.shard = w.shard
GROUP BY w.shard, l.byte_size
