-- Domains holding more than 1% of all landed rows, with their counts and shares.
WITH c AS (SELECT string_split(url, '/')[3] AS domain, count(*) AS n FROM web_docs GROUP BY 1),
t AS (SELECT count(*) AS n FROM web_docs)
SELECT c.domain, c.n AS estimated_rows, c.n / t.n AS share
FROM c CROSS JOIN t WHERE c.domain IS NOT NULL AND c.n / t.n > 0.01
