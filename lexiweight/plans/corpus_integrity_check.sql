-- Orphan lines, repeated chunks and listed files without lines.
WITH known AS (
  SELECT file_id FROM corpus_files UNION SELECT file_id FROM file_changes WHERE file_id IS NOT NULL
)
SELECT 'orphan_lines' AS "check", file_id, count(*) AS n_rows FROM file_lines
WHERE file_id NOT IN (SELECT file_id FROM known) GROUP BY ALL
UNION ALL
SELECT 'repeated_chunk', file_id, CAST(count(*) - count(DISTINCT byte_offset) AS BIGINT) FROM file_lines
GROUP BY file_id HAVING count(*) > count(DISTINCT byte_offset)
UNION ALL
SELECT DISTINCT 'missing_lines', file_id, CAST(0 AS BIGINT) FROM corpus_files
WHERE size_bytes > 0 AND file_id NOT IN (SELECT file_id FROM file_lines)
