-- Every version of every path; any later change of the path ends it.
WITH events AS (
  SELECT collection, file_name, file_id, 'put' AS change, NULL AS changed_at, NULL AS change_id FROM corpus_files
  UNION ALL
  SELECT DISTINCT collection, file_name, file_id, change, changed_at, change_id FROM file_changes
), held AS (
  SELECT *, lead(changed_at) OVER path AS valid_to FROM events
  WINDOW path AS (PARTITION BY collection, file_name ORDER BY changed_at NULLS FIRST, change_id)
)
SELECT collection, file_name,
  CAST(row_number() OVER (PARTITION BY collection, file_name ORDER BY changed_at NULLS FIRST, change_id) AS INTEGER) AS version,
  file_id, changed_at AS valid_from, valid_to
FROM held WHERE change = 'put'
