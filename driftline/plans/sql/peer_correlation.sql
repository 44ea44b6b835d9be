WITH {{returns}},
peers AS (FROM returns JOIN watchlist USING (symbol))
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, peer_group_id, count(*) AS shared_minutes,
    CASE WHEN least(max(a.move) - min(a.move), max(b.move) - min(b.move)) > 1e-9
        THEN corr(a.move, b.move) END AS correlation
FROM peers AS a JOIN peers AS b USING (peer_group_id, ts)
WHERE a.symbol < b.symbol
GROUP BY 1, 2, 3
HAVING count(*) >= 30
