-- Hits of the five usual next words of older lines among the pairs of the newest 168 hours.
WITH lines AS (SELECT DISTINCT line_id, line, written_at FROM text_lines),
toks AS (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS t,
                written_at > (SELECT max(written_at) FROM text_lines) - INTERVAL 168 HOURS AS test FROM lines),
pairs AS (SELECT t[i] AS word, t[i + 1] AS next_word, test FROM toks, unnest(generate_series(1, len(t) - 1)) AS g(i)),
learned AS (SELECT word, next_word, count(*) AS c,
                   row_number() OVER (PARTITION BY word ORDER BY count(*) DESC, next_word) AS rank
            FROM pairs WHERE NOT test GROUP BY 1, 2),
known AS (SELECT word, sum(c) AS n_train FROM learned GROUP BY 1)
SELECT p.word, count(*) AS n, CAST(coalesce(any_value(n_train), 0) AS BIGINT) AS n_train,
       count(*) FILTER (rank = 1) AS hits_1, count(*) FILTER (rank <= 5) AS hits_5
FROM pairs p LEFT JOIN learned l ON p.word = l.word AND p.next_word = l.next_word LEFT JOIN known k ON p.word = k.word
WHERE test GROUP BY p.word
