WITH {{runs}}
SELECT symbol, first_ts AS ts, trend, first_close AS close, first_ewma AS series_ewma,
    lag(bar_count) OVER (PARTITION BY symbol ORDER BY first_ts) AS previous_run_bars
FROM runs
QUALIFY previous_run_bars IS NOT NULL
