-- Listed shards with no attempt or whose latest attempt did not succeed.
WITH listed AS (SELECT DISTINCT shard FROM shard_manifest),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY shard ORDER BY started_at DESC, attempt_id DESC) AS r,
         count(*) OVER (PARTITION BY shard) AS n
  FROM landing_log
)
SELECT l.shard, CAST(coalesce(r.n, 0) AS BIGINT) AS attempts, r.status AS last_status, r.started_at AS last_started_at
FROM listed l LEFT JOIN ranked r ON r.shard = l.shard AND r.r = 1
WHERE r.status IS NULL OR r.status <> 'SUCCEEDED'
