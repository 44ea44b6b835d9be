WITH {{export_bars}},
delivered AS (
    SELECT symbol, ts, close, modified_at::DATE AS delivery FROM export_bars
    WHERE close IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY delivery, symbol, ts ORDER BY modified_at DESC, file_path DESC, line_no DESC
    ) = 1
),
points AS (
    SELECT symbol, ts, 0 AS id, close AS x FROM delivered AS own
    WHERE NOT EXISTS (
        FROM delivered AS earlier
        WHERE earlier.symbol = own.symbol AND earlier.delivery < own.delivery AND earlier.ts >= own.ts
    )
),
{{members}},
{{indicators}}
SELECT symbol, window_start, window_end, value_count, latest_close, ewma, z_score
FROM windows JOIN (SELECT symbol, max(ts) AS last_ts FROM points GROUP BY ALL) USING (symbol)
WHERE window_end <= last_ts - INTERVAL 2 MINUTE
