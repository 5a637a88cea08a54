-- URL domain, approximate tokens and cleaned length per landed row.
WITH normalized AS (
  SELECT *, regexp_replace(trim(text, ' '), '[ \t\n\x0B\f\r]+', ' ', 'g') AS cleaned_text
  FROM web_docs
)
SELECT id, url, string_split(url, '/')[3] AS domain,
       CAST(len(string_split(cleaned_text, ' ')) AS BIGINT) AS approx_tokens,
       CAST(length(cleaned_text) AS BIGINT) AS char_length
FROM normalized
