{{used_ticks}},
points AS (FROM used_ticks),
{{members}},
{{indicators}}
