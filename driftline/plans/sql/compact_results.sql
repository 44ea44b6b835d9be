WITH {{results}},
marked AS (
    SELECT *,
        row_number() OVER (PARTITION BY symbol, window_end ORDER BY {{written_last}}) = 1 AS kept,
        count(DISTINCT (latest_close, ewma)) OVER (PARTITION BY symbol, window_end) > 1 AS conflicts
    FROM results
)
SELECT symbol, window_end::DATE AS trade_date, count(DISTINCT file_path) AS source_files, count(*) AS lines_read,
    count(*) FILTER (kept) AS windows_kept, count(*) FILTER (kept AND conflicts) AS conflicting_windows,
    last(latest_close ORDER BY window_end) FILTER (kept) AS last_close
FROM marked
GROUP BY ALL
