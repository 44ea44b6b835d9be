{{results}},
recent_results AS (
    FROM results QUALIFY dense_rank() OVER (PARTITION BY symbol ORDER BY modified_at DESC, file_path DESC) <= 5
)
