-- Rows landed more than 24 hours after the first row of their shard.
WITH f AS (SELECT shard, min(landed_at) AS first FROM web_docs GROUP BY shard)
SELECT w.id, w.shard, w.landed_at, f.first AS shard_first_landed_at,
       (epoch_us(w.landed_at) - epoch_us(f.first)) / 3600000000.0 AS delay_hours
FROM web_docs w JOIN f ON f.shard = w.shard
WHERE epoch_us(w.landed_at) - epoch_us(f.first) > 24 * 3600000000
