-- TF-IDF per collection after all feed changes.
WITH ch AS (
  SELECT DISTINCT change_id, collection, file_name, change, file_id, changed_at FROM file_changes
), last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY collection, file_name ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM ch) WHERE rn = 1
), snap AS (
  SELECT coalesce(l.collection, c.collection) AS collection, coalesce(l.file_name, c.file_name) AS file_name,
         CASE WHEN c.change IS NULL THEN l.file_id ELSE c.file_id END AS file_id,
         CASE WHEN c.change IS NULL THEN l.modified_at ELSE c.changed_at END AS modified_at
  FROM corpus_files l FULL OUTER JOIN last c ON l.collection = c.collection AND l.file_name = c.file_name
  WHERE c.change IS NULL OR c.change = 'put'
), docs AS (
  SELECT collection, file_name, file_id FROM snap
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
)
SELECT collection, file_name, term,
       CAST(term_count AS DOUBLE) / doc_len AS tf,
       CAST(n_docs AS DOUBLE) / doc_freq AS idf,
       CASE WHEN n_docs = doc_freq THEN CAST(term_count AS DOUBLE) / doc_len
            ELSE CAST(term_count AS DOUBLE) / doc_len * log10(CAST(n_docs AS DOUBLE) / doc_freq) END AS tf_idf
FROM postings JOIN sizes USING (collection)
