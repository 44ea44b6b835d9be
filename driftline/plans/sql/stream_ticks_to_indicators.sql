WITH {{used_ticks}},
points AS (
    SELECT symbol, date_trunc('minute', trade.ts) AS ts, 0 AS id, last(price ORDER BY trade.ts, tick_id) AS x
    FROM used_ticks AS trade
    GROUP BY 1, 2
),
{{members}},
{{indicators}}
SELECT symbol, window_start, window_end, value_count AS bar_count, latest_close, ewma, z_score, upper_band, lower_band
FROM windows
WHERE window_end <= (SELECT max(ts) FROM used_ticks) - INTERVAL 2 MINUTE
