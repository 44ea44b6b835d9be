WITH points AS (SELECT '' AS symbol, ts, event_id AS id, value AS x FROM events WHERE ts IS NOT NULL
    AND isfinite(value)),
{{members}},
{{indicators}},
-- After 200 steps a value weighs under 1e-30, so this frame gives the full recurrence to the last digit.
histories AS (SELECT *, list(latest_close) OVER (ORDER BY window_end ROWS 200 PRECEDING) AS history FROM windows)
SELECT {{nine_columns}},
    list_reduce(history, lambda level, x: 0.3 * x + 0.7 * level) AS series_ewma
FROM histories
