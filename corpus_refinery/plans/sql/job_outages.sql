-- Series of failed runs between two runs that did not fail, counted from the run history in order.
WITH runs AS (
  SELECT DISTINCT * FROM run_audit
  WHERE regexp_full_match(execution_timestamp, '\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d{6}|\+00:00)| \d\d:\d\d:\d\d)')
),
placed AS (
  SELECT *, CAST(replace(replace(execution_timestamp, '+00:00', ''), 'T', ' ') AS TIMESTAMP) AS ran_at FROM runs
),
numbered AS (
  SELECT *, sum(CASE WHEN status = 'FAILED' THEN 0 ELSE 1 END) OVER w AS successes, lead(ran_at) OVER w AS next_at, lead(status) OVER w AS next_status
  FROM placed WINDOW w AS (PARTITION BY job_name, env_mode ORDER BY ran_at, status <> 'FAILED' ROWS UNBOUNDED PRECEDING)
)
SELECT job_name, env_mode, min(ran_at) AS failed_since, max(ran_at) AS last_failed_at, count(*) AS failed_runs,
  max(next_at) FILTER (next_status <> 'FAILED') AS recovered_at
FROM numbered WHERE status = 'FAILED' GROUP BY job_name, env_mode, successes
