WITH {{used_bars}},
{{usable_profiles}},
settings AS (
    SELECT symbol, profile_id, window_minutes, slide_minutes, alpha, z_threshold, band_k, min_periods
    FROM watchlist JOIN usable_profiles USING (profile_id)
    UNION ALL
    SELECT symbol, NULL, 5, 1, 0.3, 2, 2, 1 FROM watchlist WHERE profile_id IS NULL
),
assigned AS (FROM used_bars JOIN settings USING (symbol)),
{{profile_windows}}
SELECT symbol,
    to_timestamp(start_minute * 60) AS window_start,
    to_timestamp((start_minute + window_minutes) * 60) AS window_end,
    list_reduce(closes, lambda level, x: alpha * x + (1 - alpha) * level) AS ewma,
    z_score,
    abs(z_score) > z_threshold + 1e-9 AS is_z_anomaly,
    CASE WHEN len(closes) > 1 THEN coalesce(abs(z_score) > band_k + 1e-9, false) END AS is_band_anomaly
FROM profile_windows
