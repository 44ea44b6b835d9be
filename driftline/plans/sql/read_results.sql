WITH {{results}}
SELECT * EXCLUDE (modified_at) FROM results
