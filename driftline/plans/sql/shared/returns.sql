{{final_bars}},
returns AS (
    SELECT bar.symbol, bar.ts, ln(bar.close / earlier.close) AS move
    FROM final_bars AS bar
    JOIN final_bars AS earlier ON earlier.symbol = bar.symbol AND earlier.ts = bar.ts - INTERVAL 1 MINUTE
)
