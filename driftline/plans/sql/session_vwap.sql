WITH {{used_ticks}},
so_far AS (
    SELECT symbol, date_trunc('minute', ts) AS minute_start, price,
        count(*) OVER today AS tick_count,
        sum(price * shares) OVER today / sum(shares) OVER today AS vwap
    FROM used_ticks
    WHERE shares > 0
    WINDOW today AS (PARTITION BY symbol, ts::DATE ORDER BY ts, tick_id)
    QUALIFY row_number() OVER (PARTITION BY symbol, minute_start ORDER BY ts DESC, tick_id DESC) = 1
)
SELECT symbol, minute_start AS ts, price AS latest_close, tick_count, vwap, price / vwap AS drift_ratio FROM so_far
