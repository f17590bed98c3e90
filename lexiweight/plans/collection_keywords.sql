-- Twenty terms with the largest total weight per collection.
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
), postings AS (
  SELECT *, CAST(sum(term_count) OVER (PARTITION BY collection, file_name) AS BIGINT) AS doc_len,
         count(*) OVER (PARTITION BY collection, term) AS doc_freq
  FROM counts
), scored AS (
  SELECT collection, file_name, term,
         CASE WHEN n_docs = doc_freq THEN CAST(term_count AS DOUBLE) / doc_len
              ELSE CAST(term_count AS DOUBLE) / doc_len * log10(CAST(n_docs AS DOUBLE) / doc_freq) END AS tf_idf
  FROM postings JOIN sizes USING (collection)
), w AS (
  SELECT collection, term, sum(tf_idf) AS weight FROM scored GROUP BY ALL
)
SELECT collection, CAST(rank AS INTEGER) AS rank, term, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY collection ORDER BY weight DESC, term) AS rank FROM w
) WHERE rank <= 20
