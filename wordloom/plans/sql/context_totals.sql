-- Neighbour slots seen around each cleaned word.
WITH lines AS (SELECT DISTINCT line_id, line FROM text_lines),
raw AS (SELECT line_id,
               string_split_regex(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') AS s
        FROM lines),
slots AS (SELECT line_id, list_transform(s, lambda x: regexp_replace(x, '[^A-Za-z0-9_]', '', 'g')) AS t
          FROM raw WHERE len(s) >= 2),
centres AS (SELECT line_id, t, i FROM slots, unnest(generate_series(1, len(t))) AS g(i) WHERE t[i] <> ''),
pairs AS (SELECT t[i] AS word, t[j] AS neighbor
          FROM centres, unnest(generate_series(greatest(1, i - 2), least(len(t), i + 2))) AS h(j) WHERE j <> i),
cooc AS (SELECT word, neighbor, CAST(count(*) AS BIGINT) AS n FROM pairs GROUP BY word, neighbor)
SELECT word, CAST(sum(n) AS BIGINT) AS total FROM cooc GROUP BY word
