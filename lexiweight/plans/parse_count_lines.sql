-- Valid stored count lines as typed rows.
WITH counts_lines AS (
  SELECT run_id, part_file, line_no,
         regexp_extract(line, '(?s)^([a-zA-Z0-9]*)#(.*)\t([0-9]+)$', 1) AS term,
         regexp_extract(line, '(?s)^([a-zA-Z0-9]*)#(.*)\t([0-9]+)$', 2) AS doc,
         TRY_CAST(regexp_extract(line, '(?s)^([a-zA-Z0-9]*)#(.*)\t([0-9]+)$', 3) AS BIGINT) AS term_count
  FROM stage_lines
  WHERE stage = 'counts' AND regexp_matches(line, '(?s)^([a-zA-Z0-9]*)#(.*)\t([0-9]+)$')
)
SELECT run_id, part_file, line_no, term, doc, term_count FROM counts_lines WHERE term_count IS NOT NULL
