SELECT bar_id, symbol, ts,
    CASE
        WHEN symbol IS NULL THEN 'no_symbol'
        WHEN symbol NOT IN (SELECT symbol FROM watchlist) THEN 'unknown_symbol'
        WHEN ts IS NULL THEN 'no_time'
        WHEN ts <> date_trunc('minute', ts) THEN 'off_minute'
        WHEN (isfinite(close) AND close > 0) IS NOT TRUE THEN 'bad_close'
        WHEN (isfinite(open) AND isfinite(high) AND isfinite(low)) IS NOT TRUE
            OR least(open, close) < low OR greatest(open, close) > high THEN 'bad_range'
        WHEN (isfinite(volume) AND volume >= 0) IS NOT TRUE THEN 'bad_volume'
        ELSE 'ok'
    END AS verdict
FROM bars
