-- Accepted rows and their mean int_score for each candidate minimum length.
WITH normalized AS (
  SELECT *, regexp_replace(trim(text, ' '), '[ \t\n\x0B\f\r]+', ' ', 'g') AS cleaned_text
  FROM web_docs
)
SELECT CAST(t.l AS INTEGER) AS min_length, count(n.shard) AS accepted, avg(n.int_score) AS avg_quality
FROM (VALUES (0), (100), (200), (300), (500), (1000)) t(l)
LEFT JOIN normalized n
  ON n.id IS NOT NULL AND n.cleaned_text IS NOT NULL AND length(n.cleaned_text) > t.l AND n.int_score BETWEEN 0 AND 5
GROUP BY t.l
