-- The windows of assigned, which holds bars together with the settings to apply.
profile_windows AS (
    SELECT *,
        CASE WHEN list_max(closes) - list_min(closes) > 1e-9
            THEN (closes[-1] - list_avg(closes)) / list_stddev_samp(closes)
        END AS z_score
    FROM (
        SELECT symbol, profile_id, window_minutes, alpha, z_threshold, band_k, min_periods, start_minute,
            list(close ORDER BY ts, bar_id) AS closes
        FROM (
            SELECT *, epoch_us(ts) // 60000000 - unnest(range(window_minutes)) AS start_minute FROM assigned
        )
        WHERE start_minute % slide_minutes = 0
        GROUP BY ALL
    )
    WHERE len(closes) >= min_periods
)
