WITH {{results}},
faults AS (
    SELECT file_path, count(*) AS line_total, bool_or(len(fields) <> 9) AS wrong_width,
        min(line_no) FILTER (NOT fits) AS first_bad
    FROM checked_lines
    GROUP BY ALL
)
SELECT file_path, symbol,
    CASE
        WHEN file_path NOT LIKE '%.csv' THEN 'ignored'
        WHEN line_total IS NULL THEN 'empty'
        WHEN wrong_width THEN 'wrong_width'
        WHEN first_bad IS NOT NULL THEN 'bad_value'
        ELSE 'ok'
    END AS verdict,
    coalesce(line_total, 0) AS line_count,
    CASE WHEN verdict <> 'ignored' THEN first_bad END AS first_bad_line
FROM result_files LEFT JOIN faults USING (file_path)
