WITH {{results}}
SELECT symbol, {{nine_columns}}
FROM results
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY window_end DESC, {{written_last}}) = 1
