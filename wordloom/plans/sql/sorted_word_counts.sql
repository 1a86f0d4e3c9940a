-- Word counts with their 1-based position in byte order of the word.
WITH lines AS (SELECT DISTINCT line_id, line FROM text_lines),
wc AS (SELECT word, CAST(count(*) AS BIGINT) AS n
       FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM lines) GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY word) AS BIGINT) AS rank, word, n
FROM wc ORDER BY rank
