WITH {{tick_windows}}
SELECT window_end, count(*) AS symbol_count, count(*) FILTER (latest_close > ewma + 1e-9) AS bullish,
    count(z_score) AS scored,
    count(*) FILTER (is_z_anomaly AND z_score > 0) AS overbought,
    count(*) FILTER (is_z_anomaly AND z_score < 0) AS undervalued,
    greatest(overbought, undervalued) >= 3 AND 10 * greatest(overbought, undervalued) >= scored AS is_market_wide
FROM windows
GROUP BY window_end
