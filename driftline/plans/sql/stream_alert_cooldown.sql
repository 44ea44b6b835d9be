WITH RECURSIVE {{tick_windows}},
candidates AS MATERIALIZED (
    SELECT symbol, window_end, latest_close, z_score, row_number()
        OVER (PARTITION BY symbol ORDER BY window_end) AS place
    FROM windows
    WHERE is_z_anomaly AND window_end <= (SELECT max(ts) FROM points) - INTERVAL 2 MINUTE
),
alerts(symbol, window_end) AS (
    SELECT symbol, min(window_end) FROM candidates GROUP BY symbol
    UNION ALL
    SELECT symbol, min(candidates.window_end) FROM alerts JOIN candidates USING (symbol)
    WHERE candidates.window_end >= alerts.window_end + INTERVAL 15 MINUTE
    GROUP BY symbol
)
SELECT symbol, window_end, latest_close, z_score,
    place - lag(place, 1, 0) OVER (PARTITION BY symbol ORDER BY window_end) - 1 AS suppressed_before
FROM candidates SEMI JOIN alerts USING (symbol, window_end)
