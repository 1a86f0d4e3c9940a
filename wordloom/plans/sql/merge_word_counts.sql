-- Occurrences of each plain token.
WITH lines AS (SELECT DISTINCT line_id, line FROM text_lines)
SELECT word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM lines)
GROUP BY word
