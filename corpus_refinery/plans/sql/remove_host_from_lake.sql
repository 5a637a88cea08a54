-- Rows of one host and all others, per table.
WITH gated AS (
  SELECT *, id IS NOT NULL AND length(cleaned_text) > 200 AND coalesce(int_score BETWEEN 0 AND 5, false) IS TRUE AS accepted
  FROM (SELECT *, regexp_replace(trim(text, ' '), '[ \t\n\x0B\f\r]+', ' ', 'g') AS cleaned_text FROM web_docs)
),
silver AS (SELECT * FROM gated WHERE accepted),
marked AS (
  SELECT accepted, coalesce(lower(regexp_replace(regexp_replace(regexp_replace(
    regexp_replace(trim(url, ' '), '^[A-Za-z]+://', ''), '[/?#].*$', '', 's'), '^.*@', '', 's'), ':[0-9]+$', '')) = 'www.studyhall.example.org', false) AS gone
  FROM gated
),
tables AS (
  SELECT 'bronze' AS table_name, gone FROM marked
  UNION ALL SELECT CASE WHEN accepted THEN 'silver' ELSE 'dead_letter' END, gone FROM marked
)
SELECT table_name, count(*) FILTER (gone) AS removed_rows, count(*) FILTER (NOT gone) AS remaining_rows FROM tables GROUP BY table_name
