-- Twenty most frequent tokens of each collection.
WITH lines AS (SELECT DISTINCT line_id, file_name, line, written_at FROM text_lines),
lab AS (SELECT l.*, f.collection FROM lines l LEFT JOIN text_files f USING (file_name))
, c AS (SELECT collection, word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT collection, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM lab) GROUP BY 1, 2)
SELECT collection, CAST(rank AS INTEGER) AS rank, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY collection ORDER BY n DESC, word) AS rank FROM c) WHERE rank <= 20
