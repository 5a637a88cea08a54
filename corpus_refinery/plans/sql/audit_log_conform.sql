-- Distinct audit rows whose run time reads in one of the three forms, with the parsed instant.
WITH d AS (SELECT DISTINCT * FROM run_audit)
SELECT *, coalesce(
    try_strptime(execution_timestamp, '%Y-%m-%dT%H:%M:%S.%f'),
    try_strptime(execution_timestamp, '%Y-%m-%dT%H:%M:%S+00:00'),
    try_strptime(execution_timestamp, '%Y-%m-%d %H:%M:%S')) AS executed_at
FROM d WHERE coalesce(
    try_strptime(execution_timestamp, '%Y-%m-%dT%H:%M:%S.%f'),
    try_strptime(execution_timestamp, '%Y-%m-%dT%H:%M:%S+00:00'),
    try_strptime(execution_timestamp, '%Y-%m-%d %H:%M:%S')) IS NOT NULL
