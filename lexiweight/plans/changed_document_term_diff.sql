-- Term counts that differ between the listing and the final version of changed paths.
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
), touched AS (
  SELECT DISTINCT collection, file_name FROM file_changes
  WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))
), before_counts AS (
  SELECT l.collection, l.file_name, v.term, v.term_count
  FROM corpus_files l JOIN touched t USING (collection, file_name) JOIN version_counts v USING (file_id)
), after_counts AS (
  SELECT s.collection, s.file_name, v.term, v.term_count
  FROM snap s JOIN touched t USING (collection, file_name) JOIN version_counts v USING (file_id)
)
SELECT coalesce(b.collection, a.collection) AS collection, coalesce(b.file_name, a.file_name) AS file_name,
       coalesce(b.term, a.term) AS term,
       coalesce(b.term_count, 0) AS count_before, coalesce(a.term_count, 0) AS count_after
FROM before_counts b FULL OUTER JOIN after_counts a
  ON b.collection = a.collection AND b.file_name = a.file_name AND b.term = a.term
WHERE coalesce(b.term_count, 0) <> coalesce(a.term_count, 0)
