WITH {{bar_windows}}
SELECT symbol, window_start, window_end, latest_close, upper_band, lower_band, is_band_anomaly FROM windows
