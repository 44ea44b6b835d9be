WITH {{used_ticks}},
numbered AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts, tick_id) - 1 AS step FROM used_ticks)
-- The recurrence written out as a weighted sum, which stays in range for up to 700,000 trades of a symbol.
SELECT tick_id, symbol, ts, price,
    pow(0.999, step) * sum(CASE WHEN step = 0 THEN 1 ELSE 0.001 END * price / pow(0.999, step))
        OVER (PARTITION BY symbol ORDER BY step) AS series_ewma
FROM numbered
