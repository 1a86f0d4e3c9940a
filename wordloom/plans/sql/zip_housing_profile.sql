-- Houses and people per zip number.
WITH l AS (SELECT DISTINCT file_name, line_no, line FROM house_lines),
p AS (SELECT file_name, line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM l),
r AS (SELECT *, CASE WHEN len(f) < 5 THEN 'too_few_fields'
                     WHEN NOT regexp_full_match(f[5], '[+-]?[0-9]+') OR TRY_CAST(f[5] AS INTEGER) IS NULL THEN 'bad_value'
                END AS reason FROM p),
h AS (SELECT file_name, line_no, f[1] AS house_id, f[4] AS zip, CAST(f[5] AS INTEGER) AS value FROM r WHERE reason IS NULL)
, hz AS (SELECT TRY_CAST(zip AS INTEGER) AS z, value FROM h WHERE regexp_full_match(zip, '[+-]?[0-9]+') AND TRY_CAST(zip AS INTEGER) IS NOT NULL),
hs AS (SELECT z, CAST(count(*) AS BIGINT) AS n_houses, CAST(sum(value) AS DOUBLE) / count(*) AS mean_value FROM hz GROUP BY z),
pl AS (SELECT DISTINCT file_name, line_no, line FROM people_lines),
pp AS (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM pl),
pv AS (SELECT CAST(f[4] AS INTEGER) AS age, CAST(f[5] AS INTEGER) AS z FROM pp
       WHERE len(f) >= 5 AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
         AND regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL),
ps AS (SELECT z, CAST(count(*) AS BIGINT) AS n_people, CAST(sum(age) AS DOUBLE) / count(*) AS mean_age FROM pv GROUP BY z)
SELECT coalesce(hs.z, ps.z) AS zip, coalesce(n_houses, 0) AS n_houses, mean_value, coalesce(n_people, 0) AS n_people, mean_age
FROM hs FULL OUTER JOIN ps ON hs.z = ps.z
