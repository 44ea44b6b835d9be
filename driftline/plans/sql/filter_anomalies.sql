WITH {{results}}
SELECT symbol, {{nine_columns}}
FROM results
QUALIFY row_number() OVER (PARTITION BY symbol, window_end ORDER BY {{written_last}}) = 1
    AND (is_z_anomaly OR is_band_anomaly)
