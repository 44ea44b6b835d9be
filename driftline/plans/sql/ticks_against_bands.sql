WITH {{used_ticks}},
{{bar_windows}},
bands AS (SELECT *, window_end::DATE AS trade_date FROM windows WHERE value_count > 1),
trades AS (SELECT *, ts::DATE AS trade_date FROM used_ticks)
SELECT tick_id, trades.symbol, price, window_end, upper_band, lower_band,
    CASE
        WHEN varies AND price > upper_band + 1e-9 THEN 'above'
        WHEN varies AND price < lower_band - 1e-9 THEN 'below'
        WHEN window_end IS NOT NULL THEN 'inside'
    END AS placement
FROM trades
ASOF LEFT JOIN bands ON trades.symbol = bands.symbol AND trades.trade_date = bands.trade_date AND ts >= window_end
