-- Collection of every labelled file as predicted from the labelled files of the four other folds.
WITH lines AS (SELECT DISTINCT line_id, file_name, line FROM text_lines),
files AS (SELECT file_name, collection, CAST(((epoch_us(modified_at) // 1000000) % 5 + 5) % 5 AS INTEGER) AS fold
          FROM text_files WHERE collection IS NOT NULL),
toks AS (SELECT file_name, fold, collection, word, count(*) AS n FROM (
           SELECT f.*, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM lines JOIN files f USING (file_name))
         GROUP BY ALL),
folds AS (SELECT DISTINCT fold AS test FROM files),
prior AS (SELECT test, collection, count(*) AS docs, sum(count(*)) OVER (PARTITION BY test) AS all_docs
          FROM folds JOIN files ON fold <> test GROUP BY 1, 2),
cnt AS (SELECT test, collection, word, sum(n) AS n FROM folds JOIN toks ON fold <> test GROUP BY 1, 2, 3),
vocab AS (SELECT DISTINCT test, word FROM cnt),
size AS (SELECT test, count(*) AS v FROM vocab GROUP BY 1),
tot AS (SELECT test, collection, sum(n) AS t FROM cnt GROUP BY 1, 2),
evidence AS (SELECT k.file_name, p.collection, sum(k.n * ln((coalesce(c.n, 0) + 1) / (coalesce(tot.t, 0) + size.v))) AS e
             FROM toks k JOIN vocab v ON v.test = k.fold AND v.word = k.word JOIN prior p ON p.test = k.fold
             JOIN size ON size.test = k.fold LEFT JOIN tot ON tot.test = k.fold AND tot.collection = p.collection
             LEFT JOIN cnt c ON c.test = k.fold AND c.collection = p.collection AND c.word = k.word GROUP BY 1, 2),
scored AS (SELECT f.file_name, f.fold, f.collection, p.collection AS predicted, ln(p.docs / p.all_docs) + coalesce(e.e, 0) AS score
           FROM files f LEFT JOIN prior p ON p.test = f.fold
           LEFT JOIN evidence e ON e.file_name = f.file_name AND e.collection = p.collection)
SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY score DESC, predicted) = 1
