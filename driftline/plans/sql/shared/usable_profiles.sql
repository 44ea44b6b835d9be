usable_profiles AS (
    FROM detector_profiles
    WHERE slide_minutes BETWEEN 1 AND window_minutes AND min_periods > 0 AND alpha > 0 AND alpha <= 1
        AND z_threshold > 0 AND isfinite(z_threshold) AND band_k > 0 AND isfinite(band_k)
)
