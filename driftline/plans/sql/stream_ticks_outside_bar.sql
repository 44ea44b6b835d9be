WITH {{used_ticks}}
SELECT tick_id, bar_id, trade.symbol, trade.ts, price, low, high,
    CASE WHEN price > high THEN 'above' ELSE 'below' END AS side
FROM used_ticks AS trade
JOIN bars ON bars.symbol = trade.symbol AND trade.ts >= bars.ts AND trade.ts < bars.ts + INTERVAL 1 MINUTE
WHERE isfinite(low) AND isfinite(high) AND low <= high AND (price > high OR price < low)
