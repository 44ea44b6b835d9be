WITH {{bar_windows}},
late AS (
    SELECT symbol, window_end, count(*) AS late_count FROM members WHERE received_at > ts + INTERVAL 3 MINUTE
        GROUP BY ALL
),
punctual AS (
    SELECT symbol, window_end, list(close ORDER BY ts, bar_id) AS known FROM members
    WHERE received_at <= ts + INTERVAL 3 MINUTE
    GROUP BY ALL
)
SELECT symbol, window_end, value_count, late_count, latest_close, ewma, z_score,
    list_reduce(known, lambda level, x: 0.3 * x + 0.7 * level) AS old_ewma,
    CASE WHEN list_max(known) - list_min(known) > 1e-9
        THEN (known[-1] - list_avg(known)) / list_stddev_samp(known)
    END AS old_z_score
FROM windows
JOIN late USING (symbol, window_end)
LEFT JOIN punctual USING (symbol, window_end)
