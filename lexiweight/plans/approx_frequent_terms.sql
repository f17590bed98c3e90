-- Terms in at least 1% of a collection's documents, with exact counts.
WITH docs AS (
  SELECT collection, file_name, file_id FROM corpus_files
  WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))
), lines AS (
  SELECT DISTINCT file_id, byte_offset, line FROM file_lines
), toks AS (
  SELECT d.collection, d.file_name, unnest(regexp_extract_all(l.line, '[^ \t\n\r\f]+')) AS token
  FROM lines l JOIN docs d USING (file_id)
), counts AS (
  SELECT collection, file_name, regexp_replace(token, '[^a-zA-Z0-9]', '', 'g') AS term,
         count(*) AS term_count
  FROM toks GROUP BY ALL
), sizes AS (
  SELECT collection, count(*) AS n_docs FROM docs GROUP BY ALL
), df AS (
  SELECT collection, term, count(*) AS doc_freq FROM counts GROUP BY ALL
)
SELECT collection, term, doc_freq AS doc_freq_est
FROM df JOIN sizes USING (collection) WHERE doc_freq >= 0.01 * n_docs
