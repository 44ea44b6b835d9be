-- What the live table of the trades' windows holds, apart from its revision numbers.
WITH {{tick_windows}}
SELECT symbol, window_start, window_end, value_count, mean_close AS mean_price, latest_close, z_score, is_z_anomaly
FROM windows
