-- Multinomial naive Bayes model of file collections with add-one smoothing.
WITH lines AS (SELECT DISTINCT line_id, file_name, line FROM text_lines),
train AS (SELECT file_name, collection FROM text_files WHERE collection IS NOT NULL),
toks AS (SELECT t.collection, unnest(regexp_extract_all(l.line, '[^ \t\n\r\f]+')) AS word
         FROM lines l JOIN train t USING (file_name)),
counts AS (SELECT collection, word, count(*) AS n FROM toks GROUP BY 1, 2),
vocab AS (SELECT DISTINCT word FROM counts),
vsize AS (SELECT count(*) AS v FROM vocab),
labels AS (SELECT collection, count(*) AS docs FROM train GROUP BY 1),
ntrain AS (SELECT count(*) AS d FROM train),
tot AS (SELECT l.collection, coalesce(sum(c.n), 0) AS t FROM labels l LEFT JOIN counts c USING (collection) GROUP BY 1),
model AS (SELECT l.collection, v.word, CAST(coalesce(c.n, 0) AS BIGINT) AS n, ln(l.docs / ntrain.d) AS log_prior,
                 ln((coalesce(c.n, 0) + 1) / (tot.t + vsize.v)) AS log_likelihood
          FROM labels l CROSS JOIN vocab v LEFT JOIN counts c ON c.collection = l.collection AND c.word = v.word
          JOIN tot ON tot.collection = l.collection, ntrain, vsize)
SELECT * FROM model
