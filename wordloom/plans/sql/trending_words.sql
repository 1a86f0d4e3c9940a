-- Twenty words per week whose share rose most clearly above all earlier weeks.
WITH lines AS (SELECT DISTINCT line_id, line, written_at FROM text_lines),
w AS (SELECT CAST(date_trunc('week', written_at) AS DATE) AS week_start,
             unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM lines),
a AS (SELECT week_start, word, count(*) AS a FROM w GROUP BY 1, 2),
s AS (SELECT week_start, sum(a) AS all_a FROM a GROUP BY 1),
t AS (SELECT s.week_start, s.all_a, sum(e.all_a) AS all_b FROM s JOIN s e ON e.week_start < s.week_start GROUP BY 1, 2),
c AS (SELECT week_start, word, a, all_a, all_b,
             coalesce(sum(a) OVER (PARTITION BY word ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b
      FROM a LEFT JOIN t USING (week_start)),
r AS (SELECT *, (a + b) / (all_a + all_b) AS r FROM c WHERE all_b > 0 AND a / all_a > b / all_b),
g AS (SELECT *, 2 * (a * ln(a / (all_a * r)) + CASE WHEN b = 0 THEN 0 ELSE b * ln(b / (all_b * r)) END) AS score FROM r)
SELECT week_start, CAST(rank AS INTEGER) AS rank, word, a AS n, CAST(b AS BIGINT) AS n_before, score FROM (
  SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY score DESC, word) AS rank FROM g) WHERE rank <= 20
