WITH {{used_bars}},
placed AS (
    SELECT symbol, ts, id, x,
        date_trunc('day', ts - INTERVAL 15 HOUR) + INTERVAL 15 HOUR AS delivery,
        date_trunc('minute', ts) - to_minutes(back) AS window_start,
        date_trunc('minute', ts) + to_minutes(5 - back) AS window_end
    FROM used_bars, range(5) AS offsets(back)
),
-- Each report on a window counts as a window of its own, of the bars delivered until then.
members AS (
    SELECT {'name': symbol, 'reported': reported} AS symbol, ts, id, x, window_start, window_end
    FROM placed JOIN (SELECT DISTINCT symbol, window_end, delivery AS reported FROM placed) USING (symbol, window_end)
    WHERE delivery <= reported
),
{{indicators}}
SELECT symbol['reported'] AS delivery_start, symbol['name'] AS symbol, window_start, window_end, value_count,
    latest_close, ewma, z_score, upper_band, lower_band
FROM windows
