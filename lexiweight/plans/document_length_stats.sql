-- Document length summary per collection, empty documents as 0.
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
), lens AS (
  SELECT d.collection, d.file_name, coalesce(c.doc_len, 0) AS doc_len FROM docs d
  LEFT JOIN (SELECT collection, file_name, sum(term_count) AS doc_len FROM counts GROUP BY ALL) c
  USING (collection, file_name)
)
SELECT collection, count(*) AS n_docs, count(*) FILTER (WHERE doc_len = 0) AS n_empty,
       CAST(min(doc_len) AS BIGINT) AS min_len, CAST(max(doc_len) AS BIGINT) AS max_len,
       avg(doc_len) AS mean_len
FROM lens GROUP BY ALL
