{{smoothed_bars}},
runs AS (
    SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts, trend, count(*) AS bar_count,
        arg_min(close, ts) AS first_close, arg_max(close, ts) AS last_close, arg_min(series_ewma, ts) AS first_ewma
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY symbol ORDER BY ts)
                - row_number() OVER (PARTITION BY symbol, trend ORDER BY ts) AS run
        FROM smoothed_bars
    )
    GROUP BY symbol, trend, run
)
