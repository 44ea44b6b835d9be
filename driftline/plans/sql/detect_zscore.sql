WITH {{bar_windows}}
SELECT symbol, window_start, window_end, latest_close, z_score, is_z_anomaly FROM windows
