-- Table partitions whose file count falls when compacted to 128 MiB files.
WITH g AS (
  SELECT table_name, partition_value, count(*) AS files_before, sum(size_bytes)::BIGINT AS total_bytes
  FROM table_files GROUP BY 1, 2
)
SELECT table_name, partition_value, files_before,
       CAST(greatest(1, ceil(total_bytes / 134217728)) AS BIGINT) AS files_after, total_bytes
FROM g WHERE greatest(1, ceil(total_bytes / 134217728)) < files_before
