WITH {{used_bars}},
{{usable_profiles}},
assigned AS (FROM used_bars, usable_profiles),
{{profile_windows}},
sizes AS (SELECT profile_id, start_minute, abs(z_score) AS size FROM profile_windows)
SELECT profile_id, count(start_minute) AS window_count,
    count(*) FILTER (size > z_threshold + 1e-9) AS z_flags,
    count(*) FILTER (size > band_k + 1e-9) AS band_flags,
    count(*) FILTER (size > greatest(z_threshold, band_k) + 1e-9) AS both_flags,
    max(size) AS max_abs_z
FROM usable_profiles LEFT JOIN sizes USING (profile_id)
GROUP BY ALL
