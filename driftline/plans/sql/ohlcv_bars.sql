WITH {{used_ticks}},
followed AS (FROM used_ticks SEMI JOIN watchlist USING (symbol)),
latest AS (
    SELECT *, date_trunc('minute', ts) AS minute_start FROM followed
    WHERE ts::DATE IN (SELECT DISTINCT ts::DATE FROM followed ORDER BY 1 DESC LIMIT 5)
)
SELECT symbol, minute_start AS ts, first(price ORDER BY latest.ts, tick_id) AS open, max(price) AS high,
    min(price) AS low,
    last(price ORDER BY latest.ts, tick_id) AS close, coalesce(sum(shares), 0)::DOUBLE AS volume, count(*) AS tick_count
FROM latest
GROUP BY symbol, minute_start
