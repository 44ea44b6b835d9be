WITH {{recent_results}}
SELECT * EXCLUDE (modified_at) FROM recent_results
