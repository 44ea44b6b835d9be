WITH {{used_ticks}}
SELECT * EXCLUDE (id, x) FROM used_ticks
