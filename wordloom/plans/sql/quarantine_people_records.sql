-- Rejected person lines with their reason.
WITH l AS (SELECT DISTINCT file_name, line_no, line FROM people_lines),
p AS (SELECT file_name, line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM l),
r AS (SELECT *, CASE WHEN len(f) < 5 THEN 'too_few_fields'
                     WHEN NOT regexp_full_match(f[4], '[+-]?[0-9]+') OR TRY_CAST(f[4] AS INTEGER) IS NULL THEN 'bad_age'
                     WHEN NOT regexp_full_match(f[5], '[+-]?[0-9]+') OR TRY_CAST(f[5] AS INTEGER) IS NULL THEN 'bad_zip'
                END AS reason FROM p),
v AS (SELECT file_name, line_no, f[1] AS person_id, f[2] AS last_name, f[3] AS first_name,
             CAST(f[4] AS INTEGER) AS age, CAST(f[5] AS INTEGER) AS zip FROM r WHERE reason IS NULL)
SELECT file_name, line_no, line, reason FROM r WHERE reason IS NOT NULL
