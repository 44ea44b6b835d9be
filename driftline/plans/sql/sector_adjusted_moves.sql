WITH {{returns}},
compared AS (
    SELECT symbol, ts, move AS log_return,
        avg(move) OVER (
            PARTITION BY sector, ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
        ) AS sector_return,
        log_return - sector_return AS own_return
    FROM returns JOIN watchlist USING (symbol)
    WHERE sector IS NOT NULL
    QUALIFY sector_return IS NOT NULL
)
SELECT *,
    CASE WHEN stddev_samp(own_return) OVER history > 1e-9
        THEN (own_return - avg(own_return) OVER history) / stddev_samp(own_return) OVER history
    END AS z_score,
    abs(z_score) > 2 + 1e-9 AS is_anomaly
FROM compared
WINDOW history AS (PARTITION BY symbol)
