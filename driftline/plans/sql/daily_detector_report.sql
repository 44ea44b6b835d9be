WITH {{tick_windows}}
SELECT symbol, window_start::DATE AS trade_date, count(*) AS window_count,
    count(*) FILTER (latest_close > ewma + 1e-9) AS bullish,
    count(*) FILTER (abs(z_score) > 1.5 + 1e-9 AND NOT is_z_anomaly) AS near_band,
    count(*) FILTER (is_z_anomaly AND z_score > 0) AS overbought,
    count(*) FILTER (is_z_anomaly AND z_score < 0) AS undervalued,
    max(abs(z_score)) AS max_abs_z
FROM windows
GROUP BY ALL
