-- Every value each document frequency ever had, from the versions that held the term.
WITH events AS (
  SELECT collection, file_name, file_id, 'put' AS change, NULL AS changed_at, NULL AS change_id FROM corpus_files
  UNION ALL
  SELECT DISTINCT collection, file_name, file_id, change, changed_at, change_id FROM file_changes
), held AS (
  SELECT *, lead(changed_at) OVER path AS valid_to FROM events
  WINDOW path AS (PARTITION BY collection, file_name ORDER BY changed_at NULLS FIRST, change_id)
), versions AS (
  SELECT * FROM held WHERE change = 'put' AND NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))
), toks AS (
  SELECT file_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS token FROM file_lines
), contained AS (
  SELECT DISTINCT file_id, regexp_replace(token, '[^a-zA-Z0-9]', '', 'g') AS term FROM toks
), moments AS (
  SELECT collection, term, changed_at AS moment, 1 AS delta FROM versions JOIN contained USING (file_id)
  UNION ALL
  SELECT collection, term, valid_to, -1 FROM versions JOIN contained USING (file_id) WHERE valid_to IS NOT NULL
), steps AS (
  SELECT collection, term, moment, sum(delta) AS delta FROM moments GROUP BY ALL HAVING sum(delta) <> 0
), totals AS (
  SELECT collection, term, moment AS valid_from,
         CAST(sum(delta) OVER (PARTITION BY collection, term ORDER BY moment NULLS FIRST) AS BIGINT) AS doc_freq,
         lead(moment) OVER (PARTITION BY collection, term ORDER BY moment NULLS FIRST) AS valid_to
  FROM steps
)
SELECT collection, term,
       CAST(row_number() OVER (PARTITION BY collection, term ORDER BY valid_from NULLS FIRST) AS INTEGER) AS period,
       doc_freq, valid_from, valid_to
FROM totals WHERE doc_freq > 0
