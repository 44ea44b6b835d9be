WITH {{used_bars}},
newest AS (
    SELECT symbol, ts AS last_ts, close AS last_close,
        (epoch_us(max(ts) OVER ()) - epoch_us(ts)) // 1000000 AS age_seconds
    FROM used_bars
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, bar_id DESC) = 1
)
SELECT symbol,
    CASE WHEN last_ts IS NULL THEN 'waiting for data' WHEN age_seconds < 300 THEN 'current' ELSE 'stale' END AS status,
    last_ts, last_close, age_seconds
FROM watchlist LEFT JOIN newest USING (symbol)
