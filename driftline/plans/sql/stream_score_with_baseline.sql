WITH {{feed_lines}},
{{final_bars}},
models AS (
    SELECT symbol, avg(move) AS mean_move, stddev_samp(move) AS stddev_move
    FROM (SELECT symbol, ln(close / open) AS move FROM final_bars WHERE isfinite(open) AND open > 0)
    GROUP BY symbol
    HAVING count(*) >= 30 AND max(move) - min(move) > 1e-9
)
SELECT file_path, line_no, symbol, ts, (ln(close / open) - mean_move) / stddev_move AS z_score,
    abs(z_score) > 2 + 1e-9 AS is_anomaly
FROM feed_bars LEFT JOIN models USING (symbol)
WHERE open > 0 AND close > 0
