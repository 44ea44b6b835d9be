WITH {{tick_windows}},
scored AS (
    SELECT symbol, coalesce(sector, 'unknown') AS sector, window_start::DATE AS trade_date, is_z_anomaly
    FROM windows LEFT JOIN watchlist USING (symbol)
    WHERE z_score IS NOT NULL
)
SELECT ['sector_date', 'sector', 'date', 'all'][grouping(sector, trade_date) + 1] AS grain, sector, trade_date,
    count(*) AS scored_windows,
    count(*) FILTER (is_z_anomaly) AS flagged_windows,
    count(DISTINCT symbol) FILTER (is_z_anomaly) AS flagged_symbols,
    flagged_windows / scored_windows AS flag_rate
FROM scored
GROUP BY CUBE (sector, trade_date)
HAVING count(*) > 0
