-- Per shard: attempts by outcome and its latest attempt.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY shard ORDER BY started_at DESC, attempt_id DESC) AS r FROM landing_log
),
agg AS (
  SELECT shard, count(*) AS attempts,
         count(*) FILTER (WHERE status = 'SUCCEEDED') AS succeeded,
         count(*) FILTER (WHERE status = 'FAILED') AS failed,
         count(*) FILTER (WHERE status = 'STARTED') AS stopped
  FROM landing_log GROUP BY shard
)
SELECT a.shard, a.attempts, a.succeeded, a.failed, a.stopped,
       r.status AS last_status, r.started_at AS last_started_at, r.finished_at AS last_finished_at,
       r.status = 'SUCCEEDED' AS landed
FROM agg a JOIN ranked r ON r.shard = a.shard AND r.r = 1
