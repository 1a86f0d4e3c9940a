-- Distinct delivered lines with the collection of their file.
SELECT l.line_id, l.file_name, l.line_no, l.line, l.written_at, l.arrived_at, f.collection
FROM (SELECT DISTINCT * FROM text_lines) l
LEFT JOIN text_files f ON f.file_name = l.file_name
