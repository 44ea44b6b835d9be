WITH {{final_bars}},
histories AS (SELECT symbol, list(close ORDER BY ts) AS closes FROM final_bars GROUP BY symbol HAVING count(*) >= 30),
-- The fold carries the pair [EWMA, sum of squared errors].
trials AS (
    SELECT symbol, len(closes) AS bar_count, alpha,
        sqrt(list_reduce(
            [[x, 0] FOR x IN closes],
            lambda state, bar: [alpha * bar[1] + (1 - alpha) * state[1], state[2] + pow(bar[1] - state[1], 2)]
        )[2] / (len(closes) - 1)) AS rmse
    FROM histories, (SELECT step / 20 AS alpha FROM range(1, 21) AS steps(step))
),
rated AS (SELECT *, rmse <= min(rmse) OVER (PARTITION BY symbol) + 1e-9 AS is_best FROM trials)
SELECT symbol, bar_count, min(alpha) FILTER (is_best) AS best_alpha, min(rmse) AS best_rmse,
    min(rmse) FILTER (alpha = 0.3) AS default_rmse
FROM rated
GROUP BY ALL
