-- Listed shards with no landed rows.
SELECT DISTINCT shard, source_path, byte_size, published_at, checksum
FROM shard_manifest m
WHERE NOT EXISTS (SELECT 1 FROM web_docs w WHERE w.shard = m.shard)
