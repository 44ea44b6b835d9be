WITH {{results}},
newest AS (FROM results QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY window_end DESC, {{written_last}}) = 1)
SELECT symbol, window_end, latest_close, ewma, z_score,
    CASE WHEN window_end IS NULL THEN 'waiting for data' ELSE {{message}} END AS message
FROM newest FULL JOIN watchlist USING (symbol)
