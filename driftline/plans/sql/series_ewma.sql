WITH {{smoothed_bars}}
SELECT symbol, ts, close, series_ewma FROM smoothed_bars
