-- Per table: files removed and added by compacting its partitions to 128 MiB files.
WITH g AS (
  SELECT table_name, partition_value, count(*) AS files_before,
         greatest(1, ceil(sum(size_bytes) / 134217728)) AS files_after
  FROM table_files GROUP BY 1, 2
)
SELECT table_name,
       CAST(sum(CASE WHEN files_after < files_before THEN files_before ELSE 0 END) AS BIGINT) AS files_removed,
       CAST(sum(CASE WHEN files_after < files_before THEN files_after ELSE 0 END) AS BIGINT) AS files_added
FROM g GROUP BY table_name
