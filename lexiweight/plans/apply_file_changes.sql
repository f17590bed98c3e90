-- The listing after every change of the feed.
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
)
SELECT collection, file_name, file_id, modified_at FROM snap
