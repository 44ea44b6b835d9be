WITH {{used_bars}},
closes AS (
    SELECT symbol, date_trunc('minute', ts) AS minute_start, last(close ORDER BY ts, bar_id) AS close
    FROM used_bars
    GROUP BY ALL
),
grid AS (
    SELECT symbol, unnest(generate_series(min(minute_start), max(minute_start), INTERVAL 1 MINUTE)) AS ts
    FROM closes
    GROUP BY symbol, minute_start::DATE
)
SELECT grid.symbol, ts, close, date_diff('minute', minute_start, ts)::INT AS age_minutes
FROM grid ASOF JOIN closes ON grid.symbol = closes.symbol AND ts >= minute_start
WHERE age_minutes < 5
