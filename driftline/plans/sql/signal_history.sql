WITH {{tick_windows}}
SELECT symbol, window_end,
    CASE WHEN latest_close > ewma + 1e-9 THEN 'bullish' ELSE 'bearish' END AS trend,
    CASE WHEN is_z_anomaly AND z_score > 0 THEN 'overbought' WHEN is_z_anomaly THEN 'undervalued' END AS band,
    CASE WHEN is_z_anomaly THEN printf('anomaly (z=%.2f)', z_score + sign(z_score) * 1e-9) END AS alert,
    concat_ws(' | ', trend || CASE trend WHEN 'bullish' THEN ': buy or hold' ELSE ': sell, short or avoid' END, band,
        alert) AS message
FROM windows
