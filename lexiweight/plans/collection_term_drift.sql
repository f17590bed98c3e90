-- Document frequency changes per collection and term across the feed.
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
), lines AS (
  SELECT DISTINCT file_id, byte_offset, line FROM file_lines
), vtoks AS (
  SELECT file_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS token FROM lines
), version_counts AS (
  SELECT file_id, regexp_replace(token, '[^a-zA-Z0-9]', '', 'g') AS term, count(*) AS term_count
  FROM vtoks GROUP BY ALL
), before_docs AS (
  SELECT collection, file_name, file_id FROM corpus_files
  WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))
), before_counts AS (
  SELECT d.collection, d.file_name, v.term, v.term_count FROM version_counts v JOIN before_docs d USING (file_id)
), after_docs AS (
  SELECT collection, file_name, file_id FROM snap
  WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))
), after_counts AS (
  SELECT d.collection, d.file_name, v.term, v.term_count FROM version_counts v JOIN after_docs d USING (file_id)
),
df_before AS (SELECT collection, term, count(*) AS doc_freq FROM before_counts GROUP BY ALL),
df_after AS (SELECT collection, term, count(*) AS doc_freq FROM after_counts GROUP BY ALL),
n_before AS (SELECT collection, count(*) AS n FROM before_docs GROUP BY ALL),
n_after AS (SELECT collection, count(*) AS n FROM after_docs GROUP BY ALL),
drift AS (
  SELECT coalesce(b.collection, a.collection) AS collection, coalesce(b.term, a.term) AS term,
         coalesce(b.doc_freq, 0) AS doc_freq_before, coalesce(a.doc_freq, 0) AS doc_freq_after
  FROM df_before b FULL OUTER JOIN df_after a ON b.collection = a.collection AND b.term = a.term
  WHERE coalesce(b.doc_freq, 0) <> coalesce(a.doc_freq, 0)
)
SELECT d.collection, d.term, d.doc_freq_before, d.doc_freq_after,
       coalesce(nb.n, 0) AS n_docs_before, coalesce(na.n, 0) AS n_docs_after
FROM drift d LEFT JOIN n_before nb USING (collection) LEFT JOIN n_after na USING (collection)
