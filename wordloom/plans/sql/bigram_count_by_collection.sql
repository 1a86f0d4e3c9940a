-- Adjacent-pair counts per collection; unlabelled and uncatalogued files form the null group.
WITH lines AS (SELECT DISTINCT line_id, file_name, line FROM text_lines),
lab AS (SELECT l.*, f.collection FROM lines l LEFT JOIN text_files f USING (file_name)),
toks AS (SELECT collection, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM lab)
SELECT collection, t[i] AS word, t[i + 1] AS next_word, CAST(count(*) AS BIGINT) AS n
FROM toks, unnest(generate_series(1, len(t) - 1)) AS g(i)
GROUP BY 1, 2, 3
