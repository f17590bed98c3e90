-- Tokens per document that normalization altered or emptied.
WITH docs AS (
  SELECT collection, file_name, file_id FROM corpus_files
  WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))
), lines AS (
  SELECT DISTINCT file_id, byte_offset, line FROM file_lines
), toks AS (
  SELECT d.collection, d.file_name, unnest(regexp_extract_all(l.line, '[^ \t\n\r\f]+')) AS token
  FROM lines l JOIN docs d USING (file_id)
)
SELECT collection, file_name, count(*) AS n_tokens,
       count(*) FILTER (WHERE regexp_replace(token, '[^a-zA-Z0-9]', '', 'g') <> token) AS n_changed,
       count(*) FILTER (WHERE regexp_replace(token, '[^a-zA-Z0-9]', '', 'g') = '') AS n_emptied
FROM toks GROUP BY ALL
