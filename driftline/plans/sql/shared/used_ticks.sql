-- Each priced trade once.
used_ticks AS (
    SELECT DISTINCT *, tick_id AS id, price AS x FROM ticks
    WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(price) AND price > 0
)
