-- Counts of ordered adjacent token pairs.
WITH lines AS (SELECT DISTINCT line_id, line FROM text_lines),
toks AS (SELECT line_id, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM lines)
SELECT t[i] AS word, t[i + 1] AS next_word, CAST(count(*) AS BIGINT) AS n
FROM toks, unnest(generate_series(1, len(t) - 1)) AS g(i)
GROUP BY 1, 2
