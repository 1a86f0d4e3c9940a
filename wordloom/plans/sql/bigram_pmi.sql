-- Pointwise mutual information of adjacent pairs seen at least five times.
WITH lines AS (SELECT DISTINCT line_id, line FROM text_lines),
toks AS (SELECT line_id, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM lines),
wc AS (SELECT word, count(*) AS c FROM (SELECT unnest(t) AS word FROM toks) GROUP BY word),
bc AS (SELECT t[i] AS word, t[i + 1] AS next_word, CAST(count(*) AS BIGINT) AS n
       FROM toks, unnest(generate_series(1, len(t) - 1)) AS g(i) GROUP BY 1, 2),
tot AS (SELECT (SELECT CAST(sum(c) AS DOUBLE) FROM wc) AS w, (SELECT CAST(sum(n) AS DOUBLE) FROM bc) AS b)
SELECT bc.word, bc.next_word, bc.n, ln(bc.n * tot.w * tot.w / (tot.b * a.c * z.c)) AS pmi
FROM bc JOIN wc a ON a.word = bc.word JOIN wc z ON z.word = bc.next_word, tot
WHERE bc.n >= 5
