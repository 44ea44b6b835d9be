files AS (FROM raw_exports),
{{lines}},
export_bars AS (
    SELECT file_path, modified_at, line_no, symbol, times[1] AS ts, numbers[2] AS open, numbers[3] AS high,
        numbers[4] AS low, numbers[5] AS close, numbers[5] AS adj_close, numbers[6] AS volume
    FROM lines
    WHERE line_no > 3 AND len(fields) = 6 AND times[1] IS NOT NULL
),
newest_exports AS (
    FROM export_bars
    WHERE close IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY modified_at DESC, file_path DESC, line_no DESC) = 1
)
