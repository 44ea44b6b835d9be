WITH {{used_ticks}},
bucketed AS (SELECT tick_id, symbol, time_bucket(INTERVAL 15 MINUTE, ts) AS bucket_start, ts, price FROM used_ticks)
SELECT *,
    row_number() OVER (PARTITION BY symbol, bucket_start ORDER BY ts, tick_id) = 1 AS is_first,
    row_number() OVER (PARTITION BY symbol, bucket_start ORDER BY ts DESC, tick_id DESC) = 1 AS is_last,
    row_number() OVER (PARTITION BY symbol, bucket_start ORDER BY price, ts, tick_id) = 1 AS is_low,
    row_number() OVER (PARTITION BY symbol, bucket_start ORDER BY price DESC, ts, tick_id) = 1 AS is_high
FROM bucketed
QUALIFY is_first OR is_last OR is_low OR is_high
