WITH members AS (
    SELECT event_type AS symbol, ts, event_id AS id, value AS x,
        date_trunc('hour', ts) - to_hours(back) AS window_start,
        date_trunc('hour', ts) + to_hours(5 - back) AS window_end
    FROM events, range(5) AS offsets(back)
    WHERE event_type IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
),
{{indicators}}
SELECT symbol AS event_type, window_start, window_end, value_count, latest_close, ewma, z_score, is_z_anomaly,
    upper_band, lower_band, is_band_anomaly
FROM windows
