WITH {{smoothed_bars}},
closings AS (SELECT symbol, ts::DATE AS trade_date, arg_max(series_ewma, ts) AS closing_ewma FROM smoothed_bars
    GROUP BY ALL),
drifts AS (
    SELECT *, closing_ewma / lag(closing_ewma) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS drift,
        CASE WHEN abs(drift) <= 0.001 + 1e-9 THEN 'stable' WHEN drift > 0 THEN 'up' WHEN drift < 0
            THEN 'down' END AS direction
    FROM closings
),
runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY symbol ORDER BY trade_date)
            - row_number() OVER (PARTITION BY symbol, direction ORDER BY trade_date) AS run
    FROM drifts
)
SELECT * EXCLUDE (run),
    CASE WHEN drift IS NOT NULL THEN row_number()
        OVER (PARTITION BY symbol, direction, run ORDER BY trade_date) END::INT AS streak
FROM runs
