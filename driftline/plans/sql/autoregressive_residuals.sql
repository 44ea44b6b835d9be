WITH {{returns}},
cases AS (
    SELECT later.symbol, later.ts, earlier.move AS x, later.move AS y,
        later.ts::DATE = (SELECT max(ts)::DATE FROM final_bars) AS is_test
    FROM returns AS later
    JOIN returns AS earlier ON earlier.symbol = later.symbol AND earlier.ts = later.ts - INTERVAL 1 MINUTE
),
fits AS (
    SELECT symbol, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope FROM cases
    WHERE NOT is_test
    GROUP BY symbol
    HAVING count(*) >= 30 AND max(x) - min(x) > 1e-9
),
residuals AS (SELECT *, y - intercept - slope * x AS residual FROM cases JOIN fits USING (symbol))
SELECT symbol, ts, intercept, slope, residual,
    abs(residual) > 2 * sqrt(avg(residual * residual) FILTER (NOT is_test)
        OVER (PARTITION BY symbol)) + 1e-9 AS is_anomaly
FROM residuals
QUALIFY is_test
