WITH {{feed_lines}}
SELECT file_path, line_no, symbol, status, ts, open, high, low, close, adj_close, volume
FROM feed_lines LEFT JOIN feed_bars USING (file_path, line_no, symbol)
