-- Cleaned text and its code-point length for every landed row.
WITH normalized AS (
  SELECT *, regexp_replace(trim(text, ' '), '[ \t\n\x0B\f\r]+', ' ', 'g') AS cleaned_text
  FROM web_docs
)
SELECT id, text, cleaned_text, CAST(length(cleaned_text) AS INTEGER) AS cleaned_length FROM normalized
