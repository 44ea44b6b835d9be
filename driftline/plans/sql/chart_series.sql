WITH {{results}},
kept AS (FROM results QUALIFY row_number() OVER (PARTITION BY symbol, window_end ORDER BY {{written_last}}) = 1),
histories AS (
    SELECT *, list(latest_close) FILTER (latest_close IS NOT NULL)
        OVER (PARTITION BY symbol ORDER BY window_end) AS history
    FROM kept
)
SELECT symbol, window_end, latest_close, list_reduce(history, lambda level, x: 0.3 * x + 0.7 * level) AS series_ewma,
    upper_band, lower_band, CASE WHEN is_z_anomaly OR is_band_anomaly THEN latest_close END AS anomaly_close
FROM histories
