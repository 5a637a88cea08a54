-- Gold profile split by snapshot label: per (dump, domain) with more than one document.
WITH normalized AS (
  SELECT *, regexp_replace(trim(text, ' '), '[ \t\n\x0B\f\r]+', ' ', 'g') AS cleaned_text
  FROM web_docs
),
silver AS (
  SELECT * FROM normalized
  WHERE id IS NOT NULL AND cleaned_text IS NOT NULL AND length(cleaned_text) > 200 AND int_score BETWEEN 0 AND 5
)
SELECT dump, string_split(url, '/')[3] AS domain, count(id) AS total_documents,
       avg(len(string_split(cleaned_text, ' '))) AS avg_tokens_per_doc, avg(int_score) AS avg_educational_score
FROM silver GROUP BY 1, 2 HAVING count(id) > 1
