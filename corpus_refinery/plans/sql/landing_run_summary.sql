-- Per landing run: shards, outcomes, span and bytes read.
SELECT run_id, count(DISTINCT shard) AS shards,
       count(*) FILTER (WHERE status = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'STARTED') AS stopped,
       min(started_at) AS started_at, max(finished_at) AS finished_at,
       sum(bytes_read)::BIGINT AS bytes_read
FROM landing_log GROUP BY run_id
