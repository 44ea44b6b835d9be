WITH {{bar_windows}}
SELECT symbol, {{nine_columns}}
FROM windows
WHERE window_end <= (SELECT max(ts) FROM points) - INTERVAL 2 MINUTE
