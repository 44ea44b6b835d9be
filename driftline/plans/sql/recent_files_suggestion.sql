WITH {{recent_results}}
SELECT symbol,
    (count(DISTINCT file_path) OVER (PARTITION BY symbol))::INT AS files_read,
    count(*) OVER (PARTITION BY symbol) AS lines_read,
    window_end, {{message}} AS message
FROM recent_results
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY window_end DESC, {{written_last}}) = 1
