-- Landed shards the manifest does not list.
SELECT shard, count(*) AS rows, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM web_docs w
WHERE NOT EXISTS (SELECT 1 FROM shard_manifest m WHERE m.shard = w.shard)
GROUP BY shard
