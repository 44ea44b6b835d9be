WITH {{tick_windows}},
flagged AS (
    SELECT symbol, window_end, z_score, CASE WHEN z_score > 0 THEN 'overbought' ELSE 'undervalued' END AS side,
        window_end - to_minutes(row_number() OVER (PARTITION BY symbol, z_score > 0 ORDER BY window_end)) AS episode
    FROM windows
    WHERE is_z_anomaly
)
SELECT symbol, min(window_end) AS first_window_end, max(window_end) AS last_window_end, side,
    count(*) AS window_count, arg_max(z_score, abs(z_score)) AS peak_z
FROM flagged
GROUP BY symbol, side, episode
