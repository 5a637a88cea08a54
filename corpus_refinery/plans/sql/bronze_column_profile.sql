-- Per bronze column: type name and NULL and non-NULL counts.
SELECT 'id' AS column_name, 'string' AS data_type, CAST(count(*) - count(id) AS BIGINT) AS null_count, CAST(count(id) AS BIGINT) AS non_null_count FROM web_docs
UNION ALL
SELECT 'text' AS column_name, 'string' AS data_type, CAST(count(*) - count(text) AS BIGINT) AS null_count, CAST(count(text) AS BIGINT) AS non_null_count FROM web_docs
UNION ALL
SELECT 'url' AS column_name, 'string' AS data_type, CAST(count(*) - count(url) AS BIGINT) AS null_count, CAST(count(url) AS BIGINT) AS non_null_count FROM web_docs
UNION ALL
SELECT 'dump' AS column_name, 'string' AS data_type, CAST(count(*) - count(dump) AS BIGINT) AS null_count, CAST(count(dump) AS BIGINT) AS non_null_count FROM web_docs
UNION ALL
SELECT 'date' AS column_name, 'string' AS data_type, CAST(count(*) - count(date) AS BIGINT) AS null_count, CAST(count(date) AS BIGINT) AS non_null_count FROM web_docs
UNION ALL
SELECT 'file_path' AS column_name, 'string' AS data_type, CAST(count(*) - count(file_path) AS BIGINT) AS null_count, CAST(count(file_path) AS BIGINT) AS non_null_count FROM web_docs
UNION ALL
SELECT 'language' AS column_name, 'string' AS data_type, CAST(count(*) - count(language) AS BIGINT) AS null_count, CAST(count(language) AS BIGINT) AS non_null_count FROM web_docs
UNION ALL
SELECT 'language_score' AS column_name, 'double' AS data_type, CAST(count(*) - count(language_score) AS BIGINT) AS null_count, CAST(count(language_score) AS BIGINT) AS non_null_count FROM web_docs
UNION ALL
SELECT 'token_count' AS column_name, 'bigint' AS data_type, CAST(count(*) - count(token_count) AS BIGINT) AS null_count, CAST(count(token_count) AS BIGINT) AS non_null_count FROM web_docs
UNION ALL
SELECT 'score' AS column_name, 'double' AS data_type, CAST(count(*) - count(score) AS BIGINT) AS null_count, CAST(count(score) AS BIGINT) AS non_null_count FROM web_docs
UNION ALL
SELECT 'int_score' AS column_name, 'bigint' AS data_type, CAST(count(*) - count(int_score) AS BIGINT) AS null_count, CAST(count(int_score) AS BIGINT) AS non_null_count FROM web_docs
UNION ALL
SELECT 'shard' AS column_name, 'string' AS data_type, CAST(count(*) - count(shard) AS BIGINT) AS null_count, CAST(count(shard) AS BIGINT) AS non_null_count FROM web_docs
UNION ALL
SELECT 'landed_at' AS column_name, 'timestamp' AS data_type, CAST(count(*) - count(landed_at) AS BIGINT) AS null_count, CAST(count(landed_at) AS BIGINT) AS non_null_count FROM web_docs
