-- Files with lines but no catalogue entry.
WITH lines AS (SELECT DISTINCT line_id, file_name, line, written_at FROM text_lines),
lab AS (SELECT l.*, f.collection FROM lines l LEFT JOIN text_files f USING (file_name))
SELECT file_name, CAST(count(*) AS BIGINT) AS n_lines, min(written_at) AS first_written, max(written_at) AS last_written
FROM lines WHERE file_name NOT IN (SELECT file_name FROM text_files) GROUP BY file_name
