WITH {{results}},
kept AS (
    FROM results
    WHERE parse_filename(file_path) LIKE 'part-%'
    QUALIFY row_number() OVER (PARTITION BY symbol, window_end ORDER BY {{written_last}}) = 1
),
histories AS (
    SELECT *, list(latest_close) FILTER (latest_close IS NOT NULL)
        OVER (PARTITION BY symbol ORDER BY window_end) AS history
    FROM kept
)
SELECT symbol, window_start, window_end, latest_close, ewma AS window_ewma,
    list_reduce(history, lambda level, x: 0.25 * x + 0.75 * level) AS series_ewma
FROM histories
