-- Token counts per collection; unlabelled files form the null group.
WITH lines AS (SELECT DISTINCT line_id, file_name, line, written_at FROM text_lines),
lab AS (SELECT l.*, f.collection FROM lines l LEFT JOIN text_files f USING (file_name))
SELECT collection, word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT collection, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM lab) GROUP BY 1, 2
