WITH {{final_bars}},
runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY symbol ORDER BY ts)
            - row_number() OVER (PARTITION BY symbol, close ORDER BY ts) AS run
    FROM final_bars
)
SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts, close, count(*) AS bar_count
FROM runs
GROUP BY symbol, close, run
HAVING count(*) >= 10
