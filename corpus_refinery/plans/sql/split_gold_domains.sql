-- Hosts whose silver rows have several domains.
WITH gated AS (
  SELECT *, id IS NOT NULL AND length(cleaned_text) > 200 AND coalesce(int_score BETWEEN 0 AND 5, false) IS TRUE AS accepted
  FROM (SELECT *, regexp_replace(trim(text, ' '), '[ \t\n\x0B\f\r]+', ' ', 'g') AS cleaned_text FROM web_docs)
),
silver AS (SELECT * FROM gated WHERE accepted),
spelled AS (
  SELECT lower(regexp_replace(regexp_replace(regexp_replace(
    regexp_replace(trim(url, ' '), '^[A-Za-z]+://', ''), '[/?#].*$', '', 's'), '^.*@', '', 's'), ':[0-9]+$', '')) AS host,
    string_split(url, '/')[3] AS domain, count(*) AS n
  FROM silver GROUP BY ALL
)
SELECT host, sum(n) AS documents, count(*) AS domains, max(n) AS largest_domain_documents
FROM spelled WHERE host <> '' GROUP BY host HAVING count(*) > 1
