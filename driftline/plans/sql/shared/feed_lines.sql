files AS (FROM feed_files WHERE file_path LIKE '%.csv'),
{{lines}},
feed_lines AS (
    SELECT *, CASE WHEN len(fields) <> 7 THEN 'wrong_width' WHEN times[1] IS NULL THEN 'bad_time'
        ELSE 'ok' END AS status
    FROM lines
    WHERE line_no > 1
),
feed_bars AS (
    SELECT file_path, line_no, symbol, times[1] AS ts, numbers[2] AS open, numbers[3] AS high, numbers[4] AS low,
        numbers[5] AS close, numbers[6] AS adj_close, numbers[7] AS volume
    FROM feed_lines
    WHERE status = 'ok'
)
