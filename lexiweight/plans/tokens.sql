-- One row per token with its 1-based position in its line.
WITH docs AS (
  SELECT collection, file_name, file_id FROM corpus_files
  WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))
), lines AS (
  SELECT DISTINCT file_id, byte_offset, line FROM file_lines
), arrays AS (
  SELECT d.collection, d.file_name, l.byte_offset, regexp_extract_all(l.line, '[^ \t\n\r\f]+') AS toks
  FROM lines l JOIN docs d USING (file_id)
)
SELECT collection, file_name, byte_offset, CAST(unnest(generate_series(1, len(toks))) AS INTEGER) AS position,
       unnest(toks) AS token
FROM arrays WHERE len(toks) > 0
