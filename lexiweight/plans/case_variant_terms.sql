-- Non-empty terms of a collection equal up to ASCII case.
WITH docs AS (
  SELECT collection, file_name, file_id FROM corpus_files
  WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))
), lines AS (
  SELECT DISTINCT file_id, byte_offset, line FROM file_lines
), toks AS (
  SELECT d.collection, d.file_name, unnest(regexp_extract_all(l.line, '[^ \t\n\r\f]+')) AS token
  FROM lines l JOIN docs d USING (file_id)
), counts AS (
  SELECT collection, file_name, regexp_replace(token, '[^a-zA-Z0-9]', '', 'g') AS term, count(*) AS term_count
  FROM toks GROUP BY ALL
), sizes AS (
  SELECT collection, count(*) AS n_docs FROM docs GROUP BY ALL
), f AS (
  SELECT collection, lower(term) AS folded, term, file_name FROM counts WHERE term <> ''
)
SELECT collection, folded, list_sort(list(DISTINCT term)) AS variants, count(DISTINCT file_name) AS doc_freq
FROM f GROUP BY ALL HAVING count(DISTINCT term) >= 2
