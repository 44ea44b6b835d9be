{{final_bars}},
trailing_closes AS (
    SELECT symbol, ts, close,
        list(close) OVER (PARTITION BY symbol ORDER BY epoch_us(ts) RANGE 299999999 PRECEDING) AS closes
    FROM final_bars
)
