-- Mean house value per zip, truncated toward zero.
WITH l AS (SELECT DISTINCT file_name, line_no, line FROM house_lines),
p AS (SELECT file_name, line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM l),
r AS (SELECT *, CASE WHEN len(f) < 5 THEN 'too_few_fields'
                     WHEN NOT regexp_full_match(f[5], '[+-]?[0-9]+') OR TRY_CAST(f[5] AS INTEGER) IS NULL THEN 'bad_value'
                END AS reason FROM p),
h AS (SELECT file_name, line_no, f[1] AS house_id, f[4] AS zip, CAST(f[5] AS INTEGER) AS value FROM r WHERE reason IS NULL)
SELECT zip, CAST(count(*) AS BIGINT) AS n, CAST(sum(value) AS BIGINT) AS total,
       CAST(CAST(sum(value) AS BIGINT) // count(*) AS DOUBLE) AS mean FROM h GROUP BY zip
