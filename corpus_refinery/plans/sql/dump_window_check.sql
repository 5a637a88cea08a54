-- Rows with an unknown snapshot label, or a well-formed crawl date outside the snapshot's window.
WITH j AS (
  SELECT w.id, w.shard, w.dump, w.date, c.dump AS known,
         timezone('UTC', c.crawl_start) AS s, timezone('UTC', c.crawl_end) AS e,
         CASE WHEN (regexp_full_match(w.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') AND try_strptime(w.date, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL) THEN strptime(w.date, '%Y-%m-%dT%H:%M:%SZ') END AS t
  FROM web_docs w LEFT JOIN crawl_dumps c ON c.dump = w.dump
)
SELECT id, shard, dump, date,
       CASE WHEN known IS NULL THEN 'unknown_dump' ELSE 'outside_window' END AS reason
FROM j
WHERE known IS NULL OR (t IS NOT NULL AND (t < s OR t > e))
