-- Distinct file names of the catalogue and the line table.
WITH lines AS (SELECT DISTINCT line_id, file_name, line FROM text_lines),
ft AS (SELECT file_name, word, CAST(count(*) AS BIGINT) AS n
       FROM (SELECT file_name, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM lines) GROUP BY 1, 2),
dtc AS (SELECT file_name, word, n, CAST(sum(n) OVER (PARTITION BY file_name) AS BIGINT) AS doc_len FROM ft),
docs AS (SELECT CAST(count(*) AS BIGINT) AS n_docs FROM (SELECT file_name FROM text_files UNION SELECT file_name FROM text_lines)),
dfs AS (SELECT word, CAST(count(*) AS BIGINT) AS df FROM dtc GROUP BY word),
scores AS (SELECT dtc.word, dtc.file_name, n, doc_len, df, n_docs, n / doc_len AS tf,
                  CASE WHEN df = n_docs THEN n / doc_len ELSE n / doc_len * log10(n_docs / df) END AS tfidf
           FROM dtc JOIN dfs USING (word), docs)
SELECT n_docs FROM docs
