-- Bars with a symbol, a time and a finite close. Repeats stay.
used_bars AS (
    SELECT *, bar_id AS id, close AS x FROM bars
    WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(close)
)
