WITH {{final_bars}},
slots AS (
    SELECT symbol, clock::DATE AS trade_date, (hour(clock) * 4 + minute(clock) // 15)::INT AS slot,
        sum(volume) AS volume
    FROM (SELECT *, ts AT TIME ZONE 'America/New_York' AS clock FROM final_bars)
    WHERE isfinite(volume) AND volume >= 0
    GROUP BY ALL
),
compared AS (
    SELECT *, CASE WHEN count(*) OVER earlier >= 2 THEN avg(volume) OVER earlier END AS usual_volume
    FROM slots
    WINDOW earlier AS (PARTITION BY symbol, slot ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, volume / nullif(usual_volume, 0) AS volume_ratio, volume_ratio > 3 + 1e-9 AS is_surge FROM compared
