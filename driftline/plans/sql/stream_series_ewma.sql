WITH {{used_bars}},
histories AS (SELECT *, list(close) OVER (PARTITION BY symbol ORDER BY ts, bar_id) AS closes FROM used_bars)
SELECT bar_id, symbol, ts, close, list_reduce(closes, lambda level, x: 0.3 * x + 0.7 * level) AS series_ewma,
    len(closes) AS bars_seen
FROM histories
