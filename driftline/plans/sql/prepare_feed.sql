WITH {{export_bars}}
SELECT * EXCLUDE (modified_at) FROM export_bars
