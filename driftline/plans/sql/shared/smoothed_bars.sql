{{final_bars}},
smoothed_bars AS (
    SELECT symbol, ts, close,
        list_reduce(closes, lambda level, x: 0.3 * x + 0.7 * level) AS series_ewma,
        CASE WHEN close > series_ewma + 1e-9 THEN 'bullish' ELSE 'bearish' END AS trend
    FROM (SELECT *, list(close) OVER (PARTITION BY symbol ORDER BY ts) AS closes FROM final_bars)
)
