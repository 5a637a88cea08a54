-- Per known crawl snapshot: silver documents, mean int_score and mean cleaned length.
WITH normalized AS (
  SELECT *, regexp_replace(trim(text, ' '), '[ \t\n\x0B\f\r]+', ' ', 'g') AS cleaned_text
  FROM web_docs
),
silver AS (
  SELECT * FROM normalized
  WHERE id IS NOT NULL AND cleaned_text IS NOT NULL AND length(cleaned_text) > 200 AND int_score BETWEEN 0 AND 5
)
SELECT c.dump, c.crawl_start, CAST(count(s.dump) AS BIGINT) AS documents,
       avg(s.int_score) AS avg_quality, avg(length(s.cleaned_text)) AS avg_char_length
FROM crawl_dumps c LEFT JOIN silver s ON s.dump = c.dump
GROUP BY c.dump, c.crawl_start
