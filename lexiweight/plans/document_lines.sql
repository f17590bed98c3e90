-- Each document's non-empty lines with its collection and file name.
WITH docs AS (
  SELECT collection, file_name, file_id FROM corpus_files
  WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))
), lines AS (
  SELECT DISTINCT file_id, byte_offset, line FROM file_lines
)
SELECT d.collection, d.file_name, l.byte_offset, l.line
FROM lines l JOIN docs d USING (file_id)
WHERE l.line <> ''
