-- Rejected rows per combination of failed rules, names joined by '+' in rule order.
WITH normalized AS (
  SELECT *, regexp_replace(trim(text, ' '), '[ \t\n\x0B\f\r]+', ' ', 'g') AS cleaned_text
  FROM web_docs
),
f AS (
  SELECT array_to_string(list_filter([
           CASE WHEN id IS NOT NULL THEN NULL ELSE 'id_not_null' END,
           CASE WHEN cleaned_text IS NOT NULL THEN NULL ELSE 'text_not_null' END,
           CASE WHEN length(cleaned_text) > 200 THEN NULL ELSE 'min_length' END,
           CASE WHEN int_score BETWEEN 0 AND 5 THEN NULL ELSE 'score_range' END
         ], lambda x: x IS NOT NULL), '+') AS failed_rules
  FROM normalized
  WHERE NOT coalesce(id IS NOT NULL AND cleaned_text IS NOT NULL AND length(cleaned_text) > 200 AND int_score BETWEEN 0 AND 5, false)
)
SELECT failed_rules, count(*) AS rows FROM f GROUP BY 1
