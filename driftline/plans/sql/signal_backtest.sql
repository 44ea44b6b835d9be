WITH {{trailing_closes}},
steps AS (
    SELECT symbol, ts, ln(lead(close) OVER (PARTITION BY symbol, ts::DATE ORDER BY ts) / close) AS move,
        CASE WHEN close > list_reduce(closes, lambda level, x: 0.3 * x + 0.7 * level) + 1e-9 THEN 1
            ELSE -1 END AS stance
    FROM trailing_closes
),
totals AS (SELECT *, sum(stance * move) OVER (PARTITION BY symbol ORDER BY ts) AS total FROM steps
    WHERE move IS NOT NULL),
falls AS (SELECT *, greatest(0, max(total) OVER (PARTITION BY symbol ORDER BY ts)) - total AS fall FROM totals)
SELECT symbol, count(*) AS step_count, count(*) FILTER (stance * move > 1e-9) AS winning_steps,
    sum(stance * move) AS strategy_return, sum(move) AS hold_return, max(fall) AS max_drawdown
FROM falls
GROUP BY symbol
