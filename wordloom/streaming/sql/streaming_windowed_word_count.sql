-- Hourly word counts by write time over lines arriving at most two hours after their hour ends.
WITH lines AS (SELECT DISTINCT line_id, line, written_at, arrived_at FROM text_lines),
s AS (SELECT line, CAST(floor(epoch_us(written_at) / 3600000000) AS BIGINT) * 3600000000 AS ws_us, epoch_us(arrived_at) AS a_us
      FROM lines)
SELECT make_timestamp(ws_us) AS window_start, word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT ws_us, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM s WHERE a_us <= ws_us + 3 * 3600000000)
GROUP BY 1, 2
