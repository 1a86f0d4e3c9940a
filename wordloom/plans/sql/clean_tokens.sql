-- Cleaned slots (non-word characters deleted), emptied slots kept, lines with under two slots skipped.
WITH lines AS (SELECT DISTINCT line_id, line FROM text_lines),
raw AS (SELECT line_id,
               string_split_regex(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') AS s
        FROM lines),
slots AS (SELECT line_id, list_transform(s, lambda x: regexp_replace(x, '[^A-Za-z0-9_]', '', 'g')) AS t
          FROM raw WHERE len(s) >= 2)
SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, t[i] AS word
FROM slots, unnest(generate_series(1, len(t))) AS g(i)
