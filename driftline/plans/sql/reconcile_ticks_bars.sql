WITH {{used_ticks}},
{{used_bars}},
traded AS (
    SELECT symbol, date_trunc('minute', ts) AS minute_start, list(price ORDER BY ts, tick_id) AS prices
    FROM used_ticks
    GROUP BY ALL
),
delivered AS (
    SELECT symbol, date_trunc('minute', ts) AS minute_start, low, high, close FROM used_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, minute_start ORDER BY bar_id DESC) = 1
)
SELECT symbol, minute_start AS ts, coalesce(len(prices), 0) AS tick_count, prices[-1] AS tick_close, close AS bar_close,
    CASE
        WHEN close IS NULL THEN 'no_bar'
        WHEN prices IS NULL THEN 'no_ticks'
        WHEN (isfinite(low) AND isfinite(high)) IS NOT TRUE THEN 'no_range'
        WHEN list_min(prices) < low OR list_max(prices) > high THEN 'outside_range'
        ELSE 'agrees'
    END AS status
FROM traded FULL JOIN delivered USING (symbol, minute_start)
