WITH {{feed_lines}},
points AS (SELECT symbol, ts, {'file': file_path, 'line': line_no} AS id, close AS x FROM feed_bars
    WHERE close IS NOT NULL),
{{members}},
{{indicators}}
SELECT symbol, {{nine_columns}}
FROM windows
WHERE window_end <= (SELECT max(ts) FROM points) - INTERVAL 2 MINUTE
