WITH {{final_bars}},
actions AS (
    SELECT symbol, ex_date, dividend, if(isfinite(split_ratio) AND split_ratio > 0, split_ratio, 1) AS ratio
    FROM corporate_actions
    WHERE symbol IS NOT NULL AND ex_date <= (SELECT max(ts)::DATE FROM final_bars)
    QUALIFY row_number() OVER (PARTITION BY symbol, ex_date ORDER BY action_id DESC) = 1
),
last_bars AS (
    SELECT actions.*, max(ts)::DATE AS bar_date, arg_max(close, ts) AS close
    FROM actions JOIN final_bars ON final_bars.symbol = actions.symbol AND ts::DATE < ex_date
    GROUP BY ALL
),
priced AS (
    SELECT *, close / coalesce((
        SELECT product(earlier.ratio) FROM actions AS earlier
        WHERE earlier.symbol = own.symbol AND earlier.ex_date > own.bar_date AND earlier.ex_date < own.ex_date
    ), 1) AS price
    FROM last_bars AS own
),
factors AS (
    SELECT bar.symbol, ts,
        coalesce(product(ratio), 1) AS split_factor,
        product(if(dividend > 0 AND dividend < price, 1 - dividend / price, 1)) / split_factor AS price_factor
    FROM final_bars AS bar LEFT JOIN priced ON priced.symbol = bar.symbol AND ts::DATE < ex_date
    GROUP BY bar.symbol, ts
)
SELECT symbol, ts, split_factor, price_factor,
    if(isfinite(open), open * price_factor, NULL) AS adj_open,
    if(isfinite(high), high * price_factor, NULL) AS adj_high,
    if(isfinite(low), low * price_factor, NULL) AS adj_low,
    close * price_factor AS adj_close,
    if(isfinite(volume), volume * split_factor, NULL) AS adj_volume
FROM final_bars JOIN factors USING (symbol, ts)
