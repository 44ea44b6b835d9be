SELECT bar_id, date_trunc('minute', ts) AS slice_start, symbol, ts, open, high, low, close, adj_close, volume
FROM bars
WHERE ts IS NOT NULL
