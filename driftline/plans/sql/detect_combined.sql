WITH {{bar_windows}}
SELECT symbol, window_start, window_end, value_count, latest_close, ewma, z_score, is_z_anomaly,
    upper_band, lower_band, is_band_anomaly
FROM windows
