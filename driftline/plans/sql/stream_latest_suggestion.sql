WITH {{results}}
SELECT symbol, window_end, latest_close, {{message}} AS message
FROM results
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY window_end DESC, {{written_last}}) = 1
