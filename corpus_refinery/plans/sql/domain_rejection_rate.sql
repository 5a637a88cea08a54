-- Per URL domain: rows, accepted, rejected and the rejected share.
WITH normalized AS (
  SELECT *, regexp_replace(trim(text, ' '), '[ \t\n\x0B\f\r]+', ' ', 'g') AS cleaned_text
  FROM web_docs
),
g AS (SELECT string_split(url, '/')[3] AS domain, count(*) AS rows, count(*) FILTER (WHERE coalesce(id IS NOT NULL AND cleaned_text IS NOT NULL AND length(cleaned_text) > 200 AND int_score BETWEEN 0 AND 5, false)) AS accepted FROM normalized GROUP BY 1)
SELECT domain, rows, accepted, rows - accepted AS rejected, (rows - accepted) / rows AS reject_rate FROM g
