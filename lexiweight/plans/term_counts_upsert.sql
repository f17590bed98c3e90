-- Term counts of the final snapshot.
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
), after_docs AS (
  SELECT collection, file_name, file_id FROM snap
  WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))
), after_counts AS (
  SELECT d.collection, d.file_name, v.term, v.term_count FROM version_counts v JOIN after_docs d USING (file_id)
)
SELECT collection, file_name, term, term_count FROM after_counts
