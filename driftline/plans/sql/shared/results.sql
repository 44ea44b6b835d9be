files AS (FROM result_files),
{{lines}},
checked_lines AS (
    SELECT *,
        len(fields) = 9 AND times[1] IS NOT NULL AND times[2] IS NOT NULL
            AND list_bool_and([fields[i] = '' OR numbers[i] IS NOT NULL FOR i IN [3, 4, 5, 7, 8]])
            AND list_bool_and([lower(fields[i]) IN ('', 'true', 'false') FOR i IN [6, 9]]) AS fits
    FROM lines
),
results AS (
    SELECT file_path, modified_at, line_no, symbol, times[1] AS window_start, times[2] AS window_end,
        numbers[3] AS latest_close, numbers[4] AS ewma, numbers[5] AS z_score,
        lower(fields[6]) = 'true' AS is_z_anomaly, numbers[7] AS upper_band, numbers[8] AS lower_band,
        lower(fields[9]) = 'true' AS is_band_anomaly
    FROM checked_lines
    WHERE file_path LIKE '%.csv'
    QUALIFY bool_and(fits) OVER (PARTITION BY file_path)
)
