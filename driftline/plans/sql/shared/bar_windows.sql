{{used_bars}},
points AS (FROM used_bars),
{{members}},
{{indicators}}
