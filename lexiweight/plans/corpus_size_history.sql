-- Documents per collection at the end of each day of the change period.
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-07-01', DATE '2026-10-01', INTERVAL 1 DAY) t(d)
), collections AS (
  SELECT collection FROM corpus_files UNION SELECT collection FROM file_changes
), ch AS (
  SELECT DISTINCT change_id, collection, file_name, change, file_id, changed_at FROM file_changes
), grid AS (
  SELECT c.collection, d.day FROM collections c, days d
), last AS (
  SELECT g.collection, g.day, c.file_name, c.change FROM grid g JOIN (
    SELECT *, row_number() OVER (PARTITION BY collection, file_name, day ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM (SELECT ch.*, dd.day FROM ch JOIN days dd ON ch.changed_at < dd.day + INTERVAL 1 DAY)
  ) c ON c.collection = g.collection AND c.day = g.day AND c.rn = 1
), present AS (
  SELECT g.collection, g.day, l.file_name FROM grid g JOIN corpus_files l USING (collection)
  WHERE NOT EXISTS (SELECT 1 FROM last x WHERE x.collection = g.collection AND x.day = g.day AND x.file_name = l.file_name)
  UNION ALL
  SELECT collection, day, file_name FROM last WHERE change = 'put'
)
SELECT g.collection, g.day,
       count(p.file_name) FILTER (WHERE NOT (starts_with(p.file_name, '_') OR starts_with(p.file_name, '.'))) AS n_docs
FROM grid g LEFT JOIN present p USING (collection, day)
GROUP BY ALL
