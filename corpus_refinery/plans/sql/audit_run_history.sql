-- Per job, mode and UTC day: runs, failed runs, record totals and the rejected share.
WITH d AS (SELECT DISTINCT * FROM run_audit),
p AS (SELECT *, coalesce(
    try_strptime(execution_timestamp, '%Y-%m-%dT%H:%M:%S.%f'),
    try_strptime(execution_timestamp, '%Y-%m-%dT%H:%M:%S+00:00'),
    try_strptime(execution_timestamp, '%Y-%m-%d %H:%M:%S')) AS executed_at FROM d)
SELECT job_name, env_mode, CAST(executed_at AS DATE) AS run_date,
       count(*) AS runs, count(*) FILTER (WHERE status = 'FAILED') AS failed_runs,
       sum(records_processed_clean)::BIGINT AS records_clean,
       sum(records_rejected_dlq)::BIGINT AS records_rejected,
       CASE WHEN sum(records_processed_clean + records_rejected_dlq) > 0
            THEN sum(records_rejected_dlq) FILTER (WHERE records_processed_clean IS NOT NULL AND records_rejected_dlq IS NOT NULL)
                 / sum(records_processed_clean + records_rejected_dlq)
       END AS reject_share
FROM p WHERE executed_at IS NOT NULL
GROUP BY 1, 2, 3
