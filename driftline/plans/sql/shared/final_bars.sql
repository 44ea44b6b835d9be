-- The last version of each bar that has a positive close.
final_bars AS (
    SELECT * FROM bars
    WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(close) AND close > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY bar_id DESC) = 1
)
