SELECT symbol, ts, bar_id, open, high, low, close, coalesce(adj_close, close) AS adj_close, volume,
    count(*) OVER same_bar AS versions,
    count(DISTINCT close) OVER same_bar + max((close IS NULL)::INT) OVER same_bar > 1 AS close_changed
FROM bars
WHERE symbol IS NOT NULL AND ts IS NOT NULL
WINDOW same_bar AS (PARTITION BY symbol, ts)
QUALIFY bar_id = max(bar_id) OVER same_bar
