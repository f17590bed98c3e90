-- Fifty phrases of each collection whose words stand together far more often than chance.
WITH docs AS (
  SELECT collection, file_name, file_id FROM corpus_files
  WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))
), lines AS (
  SELECT DISTINCT file_id, byte_offset, line FROM file_lines
), toks AS (
  SELECT d.collection, d.file_name, l.byte_offset,
         unnest(regexp_extract_all(l.line, '[^ \t\n\r\f]+')) AS token,
         generate_subscripts(regexp_extract_all(l.line, '[^ \t\n\r\f]+'), 1) AS position
  FROM lines l JOIN docs d USING (file_id)
), neighbours AS (
  SELECT collection, regexp_replace(token, '[^a-zA-Z0-9]', '', 'g') AS first_term,
         regexp_replace(lead(token) OVER (PARTITION BY collection, file_name ORDER BY byte_offset, position),
                        '[^a-zA-Z0-9]', '', 'g') AS second_term
  FROM toks
), phrases AS (
  SELECT collection, first_term, second_term, count(*) AS n FROM neighbours
  WHERE first_term <> '' AND second_term <> '' GROUP BY ALL
), weighted AS (
  SELECT collection, first_term, second_term, n,
         n * ln(n * CAST(sum(n) OVER (PARTITION BY collection) AS DOUBLE)
                / (CAST(sum(n) OVER (PARTITION BY collection, first_term) AS DOUBLE)
                   * CAST(sum(n) OVER (PARTITION BY collection, second_term) AS DOUBLE))) AS weight
  FROM phrases
)
SELECT collection, CAST(rank AS INTEGER) AS rank, first_term, second_term, n, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY collection ORDER BY round(weight, 6) DESC, first_term, second_term) AS rank
  FROM weighted
) WHERE rank <= 50
