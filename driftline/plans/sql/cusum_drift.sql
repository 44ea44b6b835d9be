WITH RECURSIVE {{final_bars}},
moves AS (
    SELECT symbol, ts, ts::DATE AS trade_date, ln(close / lag(close) OVER in_day) AS move, row_number()
        OVER in_day AS step
    FROM final_bars
    WINDOW in_day AS (PARTITION BY symbol, ts::DATE ORDER BY ts)
),
scores AS MATERIALIZED (
    SELECT *, move / stddev_samp(move) OVER whole_day AS score FROM moves
    WINDOW whole_day AS (PARTITION BY symbol, trade_date)
    QUALIFY max(move) OVER whole_day - min(move) OVER whole_day > 1e-9
),
sums(symbol, trade_date, step, ts, up, down) AS (
    SELECT symbol, trade_date, step, ts, 0::DOUBLE, 0::DOUBLE FROM scores WHERE step = 1
    UNION ALL
    SELECT scores.symbol, scores.trade_date, scores.step, scores.ts,
        greatest(0, CASE WHEN greatest(up, down) > 4 + 1e-9 THEN 0 ELSE up END + score - 0.5),
        greatest(0, CASE WHEN greatest(up, down) > 4 + 1e-9 THEN 0 ELSE down END - score - 0.5)
    FROM sums
    JOIN scores ON scores.symbol = sums.symbol AND scores.trade_date = sums.trade_date AND scores.step = sums.step + 1
)
SELECT symbol, ts, CASE WHEN up > down THEN 'up' ELSE 'down' END AS direction, greatest(up, down) AS statistic
FROM sums
WHERE statistic > 4 + 1e-9
