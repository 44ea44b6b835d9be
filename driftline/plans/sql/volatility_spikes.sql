WITH {{bar_windows}},
widths AS (SELECT symbol, window_end, 4 * stddev_close AS band_width FROM windows WHERE value_count > 1),
compared AS (
    SELECT *, CASE WHEN count(*) OVER earlier >= 10 THEN avg(band_width) OVER earlier END AS usual_width
    FROM widths
    WINDOW earlier AS (PARTITION BY symbol ORDER BY epoch(window_end) RANGE BETWEEN 3600 PRECEDING AND 300 PRECEDING)
)
SELECT *, CASE WHEN usual_width > 1e-9 THEN band_width / usual_width END AS width_ratio,
    width_ratio > 3 + 1e-9 AS is_spike
FROM compared
