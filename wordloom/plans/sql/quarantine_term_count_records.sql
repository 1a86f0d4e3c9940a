-- Unusable term-count lines with the reason.
WITH p AS (SELECT file_name, line_no, record,
              regexp_full_match(record, '(?s)(.+)@([^@\t]+)\t([0-9]+)/([0-9]+)') AS ok,
              regexp_extract(record, '(?s)^(.+)@([^@\t]+)\t([0-9]+)/([0-9]+)$', 1) AS word,
              regexp_extract(record, '(?s)^(.+)@([^@\t]+)\t([0-9]+)/([0-9]+)$', 2) AS doc_id,
              TRY_CAST(regexp_extract(record, '(?s)^(.+)@([^@\t]+)\t([0-9]+)/([0-9]+)$', 3) AS BIGINT) AS n,
              TRY_CAST(regexp_extract(record, '(?s)^(.+)@([^@\t]+)\t([0-9]+)/([0-9]+)$', 4) AS BIGINT) AS doc_len
       FROM term_count_lines),
valid AS (SELECT * FROM p WHERE ok AND n IS NOT NULL AND doc_len IS NOT NULL AND doc_len > 0),
keys AS (SELECT word, doc_id, count(DISTINCT (n, doc_len)) AS variants FROM valid GROUP BY 1, 2),
tc AS (SELECT DISTINCT v.word, v.doc_id, v.n, v.doc_len FROM valid v JOIN keys k USING (word, doc_id) WHERE k.variants = 1)
SELECT file_name, line_no, record, 'malformed' AS reason FROM p
WHERE NOT (ok AND n IS NOT NULL AND doc_len IS NOT NULL AND doc_len > 0)
UNION ALL
SELECT v.file_name, v.line_no, v.record, 'conflict' FROM valid v JOIN keys k USING (word, doc_id) WHERE k.variants > 1
