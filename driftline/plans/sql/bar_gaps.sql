WITH {{used_bars}},
covered AS (SELECT DISTINCT symbol, date_trunc('minute', ts) AS ts FROM used_bars),
steps AS (SELECT *, lead(ts) OVER (PARTITION BY symbol, ts::DATE ORDER BY ts) AS gap_end FROM covered)
SELECT symbol, ts + INTERVAL 1 MINUTE AS gap_start, gap_end,
    (date_diff('minute', ts, gap_end) - 1)::INT AS missing_minutes
FROM steps
WHERE missing_minutes > 0
