-- Search terms and how many the searched collections know.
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
), qtok AS (
  SELECT query_id, collection AS scope,
         unnest(regexp_extract_all(coalesce(query_text, ''), '[^ \t\n\r\f]+')) AS token
  FROM search_queries
), qterms AS (
  SELECT DISTINCT query_id, scope, regexp_replace(token, '[^a-zA-Z0-9]', '', 'g') AS term FROM qtok
  WHERE regexp_replace(token, '[^a-zA-Z0-9]', '', 'g') <> ''
), vocab AS (
  SELECT DISTINCT collection, term FROM counts
)
SELECT s.query_id, CAST(coalesce(n.n_terms, 0) AS BIGINT) AS n_terms, CAST(coalesce(n.n_known, 0) AS BIGINT) AS n_known
FROM search_queries s LEFT JOIN (
  SELECT query_id, count(*) AS n_terms,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM vocab v WHERE v.term = q.term
                                        AND (q.scope IS NULL OR v.collection = q.scope))) AS n_known
  FROM qterms q GROUP BY ALL
) n USING (query_id)
