WITH {{tick_windows}},
scored AS (
    SELECT symbol, abs(z_score) AS size, window_start::DATE = max(window_start::DATE) OVER () AS is_test
    FROM windows
    WHERE z_score IS NOT NULL
),
fitted AS (
    SELECT symbol, count(*) FILTER (NOT is_test) AS train_windows,
        CASE WHEN train_windows >= 100
            THEN (list(size ORDER BY size) FILTER (NOT is_test))[(99 * train_windows + 99) // 100] ELSE 2
        END AS threshold
    FROM scored
    GROUP BY symbol
)
SELECT symbol, train_windows, count(*) FILTER (is_test) AS test_windows, threshold,
    count(*) FILTER (is_test AND size > threshold + 1e-9) AS test_flags,
    count(*) FILTER (is_test AND size > 2 + 1e-9) AS default_flags
FROM scored JOIN fitted USING (symbol)
GROUP BY symbol, train_windows, threshold
