-- Lines arriving more than two hours after their hourly window closes, with their delay.
WITH lines AS (SELECT DISTINCT line_id, file_name, line_no, written_at, arrived_at FROM text_lines),
s AS (SELECT *, CAST(floor(epoch_us(written_at) / 3600000000) AS BIGINT) * 3600000000 AS ws_us FROM lines)
SELECT line_id, file_name, line_no, written_at, arrived_at, make_timestamp(ws_us) AS window_start,
       epoch_us(arrived_at) - epoch_us(written_at) AS delay_us
FROM s WHERE epoch_us(arrived_at) > ws_us + 3 * 3600000000
