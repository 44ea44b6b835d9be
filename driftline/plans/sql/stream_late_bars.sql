WITH {{used_bars}},
delivered AS (SELECT *, (received_at - INTERVAL 15 HOUR)::DATE AS delivery FROM used_bars),
fronts AS (
    SELECT delivery, max(max(ts)) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM delivered
    GROUP BY delivery
),
members AS (
    SELECT *,
        date_trunc('minute', ts) - to_minutes(back) AS window_start,
        date_trunc('minute', ts) + to_minutes(5 - back) AS window_end
    FROM delivered JOIN fronts USING (delivery), range(5) AS offsets(back)
    WHERE front IS NULL OR window_end > front - INTERVAL 2 MINUTE
),
{{indicators}}
SELECT symbol, window_start, window_end, value_count, latest_close, ewma, z_score
FROM windows
WHERE window_end <= (SELECT max(ts) FROM used_bars) - INTERVAL 2 MINUTE
