-- Corpus and vocabulary size per collection.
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
), per AS (
  SELECT collection, count(DISTINCT file_name) AS docs_with_tokens, CAST(sum(term_count) AS BIGINT) AS n_tokens,
         count(DISTINCT term) AS n_terms,
         CAST(coalesce(sum(term_count) FILTER (WHERE term = ''), 0) AS BIGINT) AS n_empty_term_tokens
  FROM counts GROUP BY ALL
)
SELECT s.collection, s.n_docs, s.n_docs - coalesce(p.docs_with_tokens, 0) AS n_empty_docs,
       coalesce(p.n_tokens, 0) AS n_tokens, coalesce(p.n_terms, 0) AS n_terms,
       coalesce(p.n_empty_term_tokens, 0) AS n_empty_term_tokens
FROM sizes s LEFT JOIN per p USING (collection)
