-- Stage lines that do not parse for their stage.
SELECT run_id, stage, part_file, line_no, line FROM stage_lines
WHERE NOT coalesce(
  (stage = 'counts' AND regexp_matches(line, '(?s)^([a-zA-Z0-9]*)#(.*)\t([0-9]+)$')
     AND TRY_CAST(regexp_extract(line, '(?s)^([a-zA-Z0-9]*)#(.*)\t([0-9]+)$', 3) AS BIGINT) IS NOT NULL)
  OR (stage = 'frequencies' AND regexp_matches(line, '(?s)^([a-zA-Z0-9]*)#(.*)\t([0-9]+)/([0-9]+)$')
     AND TRY_CAST(regexp_extract(line, '(?s)^([a-zA-Z0-9]*)#(.*)\t([0-9]+)/([0-9]+)$', 3) AS BIGINT) IS NOT NULL
     AND TRY_CAST(regexp_extract(line, '(?s)^([a-zA-Z0-9]*)#(.*)\t([0-9]+)/([0-9]+)$', 4) AS BIGINT) > 0), false)
