-- Stored counts of each run with document lengths attached.
WITH counts_lines AS (
  SELECT run_id, part_file, line_no,
         regexp_extract(line, '(?s)^([a-zA-Z0-9]*)#(.*)\t([0-9]+)$', 1) AS term,
         regexp_extract(line, '(?s)^([a-zA-Z0-9]*)#(.*)\t([0-9]+)$', 2) AS doc,
         TRY_CAST(regexp_extract(line, '(?s)^([a-zA-Z0-9]*)#(.*)\t([0-9]+)$', 3) AS BIGINT) AS term_count
  FROM stage_lines
  WHERE stage = 'counts' AND regexp_matches(line, '(?s)^([a-zA-Z0-9]*)#(.*)\t([0-9]+)$')
), run_counts AS (
  SELECT run_id, doc, term, CAST(sum(term_count) AS BIGINT) AS term_count
  FROM counts_lines WHERE term_count IS NOT NULL GROUP BY ALL
), with_len AS (
  SELECT *, CAST(sum(term_count) OVER (PARTITION BY run_id, doc) AS BIGINT) AS doc_len FROM run_counts
)
SELECT run_id, doc, term, term_count, doc_len FROM with_len
