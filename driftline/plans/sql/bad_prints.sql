WITH {{used_ticks}}
SELECT tick_id, symbol, ts, price, lag(price) OVER in_order AS previous_price, lead(price) OVER in_order AS next_price
FROM used_ticks
WINDOW in_order AS (PARTITION BY symbol ORDER BY ts, tick_id)
QUALIFY abs(ln(price / previous_price)) > 0.01 + 1e-9 AND abs(ln(price / next_price)) > 0.01 + 1e-9
    AND abs(ln(previous_price / next_price)) <= 0.005 + 1e-9
