WITH alive AS (SELECT DISTINCT tick_id, symbol, ts FROM ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL),
breaks AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY symbol ORDER BY ts, tick_id) + INTERVAL 5 MINUTE AS after_silence
        FROM alive
),
stretches AS (SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY symbol ORDER BY ts) AS stretch FROM breaks)
SELECT symbol, min(ts) AS active_from, max(ts) AS silent_from, count(*) AS tick_count
FROM stretches
GROUP BY symbol, stretch
HAVING max(ts) <= (SELECT max(ts) FROM alive) - INTERVAL 7 MINUTE
