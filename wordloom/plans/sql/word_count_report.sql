-- Word counts with their word<TAB>n report line.
WITH lines AS (SELECT DISTINCT line_id, line FROM text_lines),
wc AS (SELECT word, CAST(count(*) AS BIGINT) AS n
       FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM lines) GROUP BY word)
SELECT word, n, word || chr(9) || n AS line FROM wc
