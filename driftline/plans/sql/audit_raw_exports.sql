WITH {{export_bars}},
offered AS (SELECT file_path, count(*) AS line_count FROM lines WHERE line_no > 3 GROUP BY ALL),
loaded AS (
    SELECT file_path, count(*) AS bar_count, count(close) AS close_count, count(DISTINCT ts) AS time_count,
        min(ts) AS first_ts, max(ts) AS last_ts
    FROM export_bars
    GROUP BY ALL
)
SELECT file_path, symbol,
    file_path IN (
        SELECT file_path FROM lines WHERE line_no = 1 AND fields[2:] = ['Open', 'High', 'Low', 'Close', 'Volume']
    ) AS order_ok,
    coalesce(bar_count, 0) AS bar_lines,
    coalesce(line_count, 0) - bar_lines AS rejected_lines,
    bar_lines - coalesce(close_count, 0) AS missing_closes,
    bar_lines - coalesce(time_count, 0) AS repeated_times,
    first_ts, last_ts
FROM raw_exports
LEFT JOIN offered USING (file_path)
LEFT JOIN loaded USING (file_path)
