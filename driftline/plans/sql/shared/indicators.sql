-- The three detectors over members.
windows AS (
    SELECT *,
        len(closes) AS value_count,
        closes[-1] AS latest_close,
        list_reduce(closes, lambda level, x: 0.3 * x + 0.7 * level) AS ewma,
        CASE WHEN varies THEN (latest_close - mean_close) / stddev_close END AS z_score,
        abs(z_score) > 2 + 1e-9 AS is_z_anomaly,
        mean_close + 2 * stddev_close AS upper_band,
        mean_close - 2 * stddev_close AS lower_band,
        CASE WHEN value_count > 1
            THEN varies AND latest_close NOT BETWEEN lower_band - 1e-9 AND upper_band + 1e-9
        END AS is_band_anomaly
    FROM (
        SELECT symbol, window_start, window_end,
            list(x ORDER BY ts, id, x) AS closes,
            avg(x) AS mean_close,
            stddev_samp(x) AS stddev_close,
            max(x) - min(x) > 1e-9 AS varies
        FROM members
        GROUP BY ALL
    )
)
