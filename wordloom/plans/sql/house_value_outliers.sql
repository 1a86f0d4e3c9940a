-- House records more than three interquartile ranges outside their zip's quartiles.
WITH l AS (SELECT DISTINCT file_name, line_no, line FROM house_lines),
p AS (SELECT file_name, line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM l),
h AS (SELECT file_name, line_no, f[1] AS house_id, f[4] AS zip, CAST(f[5] AS INTEGER) AS value FROM p
      WHERE len(f) >= 5 AND regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL),
q AS (SELECT zip, count(*) AS n, quantile_cont(CAST(value AS DOUBLE), 0.25) AS q1,
             quantile_cont(CAST(value AS DOUBLE), 0.75) AS q3 FROM h GROUP BY zip)
SELECT file_name, line_no, house_id, zip, value, n, q1, q3 FROM h JOIN q USING (zip)
WHERE value < q1 - 3 * (q3 - q1) OR value > q3 + 3 * (q3 - q1)
