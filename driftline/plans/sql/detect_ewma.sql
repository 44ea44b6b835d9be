WITH {{bar_windows}}
SELECT symbol, window_start, window_end, ewma FROM windows
