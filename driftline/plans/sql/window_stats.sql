WITH {{bar_windows}}
SELECT symbol, window_start, window_end, value_count, mean_close, stddev_close, latest_close, closes FROM windows
