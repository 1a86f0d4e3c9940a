-- Words of five or more characters with a similar word that is at least ten times as frequent.
WITH lines AS (SELECT DISTINCT line_id, line FROM text_lines),
slots AS (SELECT string_split_regex(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') AS s FROM lines),
words AS (SELECT translate(regexp_replace(w, '[^A-Za-z0-9_]', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
          FROM (SELECT unnest(s) AS w FROM slots WHERE len(s) >= 2)),
counts AS (SELECT word, count(*) AS n FROM words WHERE length(word) >= 5 GROUP BY word),
near AS (SELECT a.word, a.n, b.word AS suggestion, b.n AS n_suggestion, levenshtein(a.word, b.word) AS distance
         FROM counts a JOIN counts b ON b.n >= 10 * a.n AND b.word <> a.word AND abs(length(a.word) - length(b.word)) <= 2
         WHERE levenshtein(a.word, b.word) <= 2)
SELECT word, n, suggestion, n_suggestion, CAST(distance AS INTEGER) AS distance
FROM near QUALIFY row_number() OVER (PARTITION BY word ORDER BY distance, n_suggestion DESC, suggestion) = 1
