WITH {{used_bars}},
points AS (
    SELECT *, max(ts) OVER (ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM used_bars
),
{{members}},
misses AS (
    SELECT bar_id, ts::DATE AS trade_date, allowance_minutes,
        count(*) FILTER (window_end <= front - to_minutes(allowance_minutes)) AS missed
    FROM members, unnest([0, 1, 2, 5, 10, 30]) AS allowances(allowance_minutes)
    GROUP BY ALL
)
SELECT trade_date, allowance_minutes, count(*) AS bar_count, count(*) FILTER (missed BETWEEN 1 AND 4) AS partly_lost,
    count(*) FILTER (missed = 5) AS wholly_lost, sum(missed)::BIGINT AS missed_windows
FROM misses
GROUP BY ALL
