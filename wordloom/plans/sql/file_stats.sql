-- Per-file profile including empty and uncatalogued files.
WITH lines AS (SELECT DISTINCT line_id, file_name, line, written_at FROM text_lines),
lab AS (SELECT l.*, f.collection FROM lines l LEFT JOIN text_files f USING (file_name))
, fl AS (SELECT file_name, CAST(count(*) AS BIGINT) AS n_lines, min(written_at) AS first_written, max(written_at) AS last_written FROM lines GROUP BY 1),
fw AS (SELECT file_name, CAST(count(*) AS BIGINT) AS n_tokens, CAST(count(DISTINCT word) AS BIGINT) AS n_words
       FROM (SELECT file_name, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM lines) GROUP BY 1),
names AS (SELECT file_name FROM text_files UNION SELECT file_name FROM lines)
SELECT names.file_name, f.file_name IS NOT NULL AS in_catalog, f.collection,
       coalesce(n_lines, 0) AS n_lines, coalesce(n_tokens, 0) AS n_tokens, coalesce(n_words, 0) AS n_words,
       first_written, last_written
FROM names LEFT JOIN text_files f USING (file_name) LEFT JOIN fl USING (file_name) LEFT JOIN fw USING (file_name)
