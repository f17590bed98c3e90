-- What would spoil the resumption of each run.
WITH lines AS (
  SELECT run_id, stage, line, CASE stage
    WHEN 'counts' THEN regexp_full_match(line, '(?s)[a-zA-Z0-9]*#.*\t[0-9]+')
    ELSE regexp_full_match(line, '(?s)[a-zA-Z0-9]*#.*\t[0-9]+/0*[1-9][0-9]*') END AS valid
  FROM stage_lines
), records AS (
  SELECT run_id, stage, regexp_extract(line, '(?s)^[a-zA-Z0-9]*#(.*)\t', 1) AS doc,
    split_part(regexp_extract(line, '[0-9/]+$'), '/', 1)::HUGEINT AS n,
    nullif(split_part(regexp_extract(line, '[0-9/]+$'), '/', 2), '')::HUGEINT AS total
  FROM lines WHERE valid
), docs AS (
  SELECT run_id, doc, coalesce(count(DISTINCT total) > 1 OR sum(n) <> max(total), false) AS incomplete
  FROM records GROUP BY ALL
)
SELECT run_id,
  (SELECT count(*) FROM lines l WHERE l.run_id = r.run_id) AS n_lines,
  (SELECT count(*) FROM lines l WHERE l.run_id = r.run_id AND NOT valid) AS n_malformed,
  (SELECT count(*) FROM docs d WHERE d.run_id = r.run_id) AS n_docs_found,
  (SELECT count(*) FROM docs d WHERE d.run_id = r.run_id AND incomplete) AS n_incomplete_docs,
  coalesce(n_docs > 0 AND n_docs >= (SELECT count(*) FROM docs d WHERE d.run_id = r.run_id), false) AS size_ok
FROM scoring_runs r
