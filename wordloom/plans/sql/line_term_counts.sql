-- Bag of words of every line.
WITH lines AS (SELECT DISTINCT line_id, line FROM text_lines)
SELECT line_id, word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT line_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM lines)
GROUP BY line_id, word
