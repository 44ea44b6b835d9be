WITH {{tick_windows}},
asked AS (
    SELECT *, window_end + to_minutes(horizon_minutes) AS deadline
    FROM windows, unnest([1, 5, 15]) AS horizons(horizon_minutes)
    WHERE is_z_anomaly
),
prices AS (SELECT symbol, ts, arg_max(price, tick_id) AS price FROM used_ticks GROUP BY ALL)
SELECT asked.symbol, window_end, horizon_minutes, z_score,
    CASE WHEN ts >= window_end THEN price END AS later_price,
    later_price / latest_close - 1 AS later_return,
    CASE WHEN z_score > 0 THEN later_price <= mean_close + 1e-9 ELSE later_price >= mean_close - 1e-9 END AS reverted
FROM asked ASOF LEFT JOIN prices ON asked.symbol = prices.symbol AND deadline > ts
