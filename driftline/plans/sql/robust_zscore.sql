WITH {{tick_windows}},
centred AS (SELECT *, list_median(closes) AS median_price FROM windows)
SELECT symbol, window_end, latest_close, median_price,
    list_median([abs(x - median_price) FOR x IN closes]) AS mad,
    CASE WHEN mad > 1e-9 THEN 0.6745 * (latest_close - median_price) / mad END AS robust_z,
    abs(robust_z) > 2 + 1e-9 AS is_anomaly
FROM centred
