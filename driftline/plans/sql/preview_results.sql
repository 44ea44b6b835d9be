WITH files AS (FROM result_files WHERE parse_filename(file_path) LIKE 'part-%.csv'),
{{lines}}
SELECT symbol,
    (row_number() OVER in_file)::INT AS row_no,
    file_path,
    count(*) OVER (PARTITION BY file_path) AS row_count,
    (first(len(fields)) OVER in_file)::INT AS column_count,
    line_text
FROM lines
WINDOW in_file AS (PARTITION BY file_path ORDER BY line_no)
QUALIFY file_path = min(file_path) OVER (PARTITION BY symbol) AND row_no <= 5
