WITH {{returns}},
days AS (SELECT symbol, ts::DATE AS trade_date, list(round(move, 9)) AS moves FROM returns GROUP BY ALL),
paired AS (
    SELECT *, lag(trade_date) OVER by_date AS baseline_date, lag(moves) OVER by_date AS baseline
    FROM days
    WINDOW by_date AS (PARTITION BY symbol ORDER BY trade_date)
),
measured AS (
    SELECT symbol, trade_date, len(moves) AS return_count, baseline_date, len(baseline) AS baseline_count,
        list_max(list_transform(list_concat(moves, baseline), lambda x: abs(
            len(list_filter(moves, lambda y: y <= x)) / len(moves)
            - len(list_filter(baseline, lambda y: y <= x)) / len(baseline)
        ))) AS distance
    FROM paired
)
SELECT *,
    CASE WHEN return_count >= 30 AND baseline_count >= 30
        THEN distance > 1.358 * sqrt((return_count + baseline_count) / (return_count * baseline_count)) + 1e-9
    END AS is_drift
FROM measured
