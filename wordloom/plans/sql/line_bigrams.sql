-- Adjacent plain-token pairs within a line.
WITH lines AS (SELECT DISTINCT line_id, line FROM text_lines),
toks AS (SELECT line_id, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM lines)
SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, t[i] AS word, t[i + 1] AS next_word
FROM toks, unnest(generate_series(1, len(t) - 1)) AS g(i)
