WITH {{final_bars}},
histories AS (
    SELECT symbol, ts, close,
        list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS history
    FROM final_bars
)
SELECT symbol, ts, close,
    CASE WHEN len(history) = 20 THEN list_avg(history) END AS baseline_mean,
    CASE WHEN list_max(history) - list_min(history) > 1e-9
        THEN (close - baseline_mean) / list_stddev_samp(history) END AS z_score,
    abs(z_score) > 2 + 1e-9 AS is_anomaly
FROM histories
