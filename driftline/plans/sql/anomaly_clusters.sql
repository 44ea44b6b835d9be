WITH RECURSIVE {{tick_windows}},
flags AS (
    SELECT symbol, sector, window_end, sign(z_score) AS side, count(*) OVER (PARTITION BY symbol) AS total
    FROM windows JOIN watchlist USING (symbol)
    WHERE is_z_anomaly
),
links AS (
    SELECT a.symbol, b.symbol AS partner
    FROM flags AS a JOIN flags AS b USING (sector, window_end, side)
    WHERE a.symbol <> b.symbol
    GROUP BY a.symbol, b.symbol, a.total, b.total
    HAVING count(*) >= 2 AND 10 * count(*) >= least(a.total, b.total)
),
reached(symbol, other) AS (
    SELECT symbol, symbol FROM links
    UNION
    SELECT reached.symbol, partner FROM reached JOIN links ON links.symbol = other
)
SELECT symbol, cluster_label, cluster_size, link_count
FROM (SELECT symbol, min(other) AS cluster_label, count(*) AS cluster_size FROM reached GROUP BY ALL)
JOIN (SELECT symbol, count(*) AS link_count FROM links GROUP BY ALL) USING (symbol)
