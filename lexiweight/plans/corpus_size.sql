-- Documents per collection, empty ones included.
WITH docs AS (
  SELECT collection, file_name, file_id FROM corpus_files
  WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))
), lines AS (
  SELECT DISTINCT file_id, byte_offset, line FROM file_lines
)
SELECT collection, count(*) AS n_docs FROM docs GROUP BY ALL
