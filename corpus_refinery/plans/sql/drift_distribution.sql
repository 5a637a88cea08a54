-- Per landing day and score 0..5: documents, the day's share and the all-silver share.
WITH normalized AS (
  SELECT *, regexp_replace(trim(text, ' '), '[ \t\n\x0B\f\r]+', ' ', 'g') AS cleaned_text
  FROM web_docs
),
silver AS (
  SELECT * FROM normalized
  WHERE id IS NOT NULL AND cleaned_text IS NOT NULL AND length(cleaned_text) > 200 AND int_score BETWEEN 0 AND 5
),
days AS (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS batch_date, count(*) AS n FROM silver GROUP BY 1),
scores AS (SELECT CAST(range AS BIGINT) AS int_score FROM range(0, 6)),
per AS (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS batch_date, int_score, count(*) AS c FROM silver GROUP BY 1, 2),
overall AS (SELECT int_score, count(*) AS c FROM silver GROUP BY 1),
total AS (SELECT count(*) AS n FROM silver)
SELECT d.batch_date, s.int_score,
       CAST(coalesce(p.c, 0) AS BIGINT) AS documents,
       coalesce(p.c, 0) / d.n AS share,
       coalesce(o.c, 0) / t.n AS overall_share
FROM days d CROSS JOIN scores s CROSS JOIN total t
LEFT JOIN per p ON p.batch_date = d.batch_date AND p.int_score = s.int_score
LEFT JOIN overall o ON o.int_score = s.int_score
