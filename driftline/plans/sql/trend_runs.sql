WITH {{runs}}
SELECT symbol, first_ts, last_ts, trend, bar_count, last_close - first_close AS price_change FROM runs
    WHERE bar_count >= 5
