-- Rows per (dump, int_score) as stored.
SELECT dump, int_score, count(*) AS rows FROM web_docs GROUP BY 1, 2
