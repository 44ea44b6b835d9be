WITH {{tick_windows}},
strongest AS (
    SELECT *, window_start::DATE AS trade_date, round(abs(z_score), 6) AS strength FROM windows
    WHERE is_z_anomaly
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY strength DESC, window_end) = 1
)
SELECT trade_date, (row_number() OVER (PARTITION BY trade_date ORDER BY strength DESC, symbol))::INT AS place,
    symbol, window_end, latest_close, z_score
FROM strongest
QUALIFY place <= 20
