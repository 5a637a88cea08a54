-- Per rule: rows not passing it, and rows where it is the only rule not passed.
WITH normalized AS (
  SELECT *, regexp_replace(trim(text, ' '), '[ \t\n\x0B\f\r]+', ' ', 'g') AS cleaned_text
  FROM web_docs
),
f AS (
  SELECT id IS NULL AS f1, cleaned_text IS NULL AS f2,
         NOT coalesce(length(cleaned_text) > 200, false) AS f3,
         NOT coalesce(int_score BETWEEN 0 AND 5, false) AS f4
  FROM normalized
)
SELECT 'id_not_null' AS rule, count(*) FILTER (WHERE f1) AS failed_rows, count(*) FILTER (WHERE f1 AND NOT f2 AND NOT f3 AND NOT f4) AS only_rule_rows FROM f
UNION ALL SELECT 'text_not_null', count(*) FILTER (WHERE f2), count(*) FILTER (WHERE f2 AND NOT f1 AND NOT f3 AND NOT f4) FROM f
UNION ALL SELECT 'min_length', count(*) FILTER (WHERE f3), count(*) FILTER (WHERE f3 AND NOT f1 AND NOT f2 AND NOT f4) FROM f
UNION ALL SELECT 'score_range', count(*) FILTER (WHERE f4), count(*) FILTER (WHERE f4 AND NOT f1 AND NOT f2 AND NOT f3) FROM f
