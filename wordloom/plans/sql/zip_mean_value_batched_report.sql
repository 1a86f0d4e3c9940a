-- Truncated mean house value per zip with its zip<TAB>mean line (Java double rendering).
WITH l AS (SELECT DISTINCT file_name, line_no, line FROM house_lines),
p AS (SELECT file_name, line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM l),
r AS (SELECT *, CASE WHEN len(f) < 5 THEN 'too_few_fields'
                     WHEN NOT regexp_full_match(f[5], '[+-]?[0-9]+') OR TRY_CAST(f[5] AS INTEGER) IS NULL THEN 'bad_value'
                END AS reason FROM p),
h AS (SELECT file_name, line_no, f[1] AS house_id, f[4] AS zip, CAST(f[5] AS INTEGER) AS value FROM r WHERE reason IS NULL)
, m AS (SELECT zip, CAST(sum(value) AS BIGINT) // count(*) AS q FROM h GROUP BY zip),
f AS (SELECT zip, q, CAST(abs(q) AS VARCHAR) AS s FROM m)
SELECT zip, CAST(q AS DOUBLE) AS mean,
       zip || chr(9) || CASE WHEN abs(q) < 10000000 THEN CAST(q AS VARCHAR) || '.0'
         ELSE (CASE WHEN q < 0 THEN '-' ELSE '' END) || s[1] || '.' ||
              coalesce(nullif(rtrim(s[2:], '0'), ''), '0') || 'E' || CAST(len(s) - 1 AS VARCHAR) END AS line
FROM f
