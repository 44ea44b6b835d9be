WITH {{export_bars}},
points AS (SELECT symbol, ts, 0 AS id, close AS x FROM newest_exports),
{{members}},
{{indicators}},
coverage AS (SELECT symbol, count(*) AS kept, max(ts) AS last_ts FROM points GROUP BY ALL),
newest AS (
    SELECT windows.* FROM windows JOIN coverage USING (symbol)
    WHERE window_end <= last_ts - INTERVAL 2 MINUTE
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY window_end DESC) = 1
)
SELECT symbol, coalesce(kept, 0) AS bar_count, window_end, latest_close, ewma, z_score,
    CASE WHEN window_end IS NULL THEN 'waiting for data' WHEN latest_close > ewma + 1e-9 THEN 'bullish'
        ELSE 'bearish' END AS trend
FROM (SELECT DISTINCT symbol FROM raw_exports)
LEFT JOIN coverage USING (symbol)
LEFT JOIN newest USING (symbol)
