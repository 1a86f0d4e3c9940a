-- Each non-empty cleaned word with every slot within two positions in its line.
WITH lines AS (SELECT DISTINCT line_id, line FROM text_lines),
raw AS (SELECT line_id,
               string_split_regex(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') AS s
        FROM lines),
slots AS (SELECT line_id, list_transform(s, lambda x: regexp_replace(x, '[^A-Za-z0-9_]', '', 'g')) AS t
          FROM raw WHERE len(s) >= 2),
centres AS (SELECT line_id, t, i FROM slots, unnest(generate_series(1, len(t))) AS g(i) WHERE t[i] <> '')
SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, t[i] AS word, CAST(j - 1 AS INTEGER) AS neighbor_pos, t[j] AS neighbor
FROM centres, unnest(generate_series(greatest(1, i - 2), least(len(t), i + 2))) AS h(j)
WHERE j <> i
