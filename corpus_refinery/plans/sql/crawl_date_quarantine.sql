-- Rows whose crawl date is missing or not a valid 'YYYY-MM-DDTHH:MM:SSZ' instant.
SELECT id, shard, date, CASE WHEN date IS NULL THEN 'missing' ELSE 'malformed' END AS reason
FROM web_docs
WHERE date IS NULL OR NOT (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') AND try_strptime(date, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL)
