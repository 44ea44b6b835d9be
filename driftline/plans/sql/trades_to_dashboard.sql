WITH {{used_ticks}},
followed AS (FROM used_ticks SEMI JOIN watchlist USING (symbol)),
points AS (
    SELECT symbol, date_trunc('minute', trade.ts) AS ts, 0 AS id, last(price ORDER BY trade.ts, tick_id) AS x
    FROM followed AS trade
    WHERE trade.ts::DATE IN (SELECT DISTINCT ts::DATE FROM followed ORDER BY 1 DESC LIMIT 5)
    GROUP BY 1, 2
),
{{members}},
{{indicators}},
finished AS (
    SELECT *, list(latest_close) OVER (PARTITION BY symbol ORDER BY window_end) AS history
    FROM windows
    WHERE window_end <= (SELECT max(ts) FROM points) - INTERVAL 2 MINUTE
)
SELECT symbol, window_end, latest_close, ewma,
    list_reduce(history, lambda level, x: 0.3 * x + 0.7 * level) AS series_ewma,
    upper_band, lower_band, if(latest_close > ewma + 1e-9, 'bullish', 'bearish') AS trend
FROM finished
