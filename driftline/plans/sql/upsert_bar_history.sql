WITH {{export_bars}},
history AS (
    SELECT symbol, ts, arg_max([open, high, low, close, volume], bar_id) AS known FROM bars
    WHERE symbol IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
),
updates AS (SELECT symbol, ts, [open, high, low, close, volume] AS revised FROM newest_exports),
merged AS (SELECT *, coalesce(revised, known) AS bar FROM history FULL JOIN updates USING (symbol, ts))
SELECT symbol, ts, bar[1] AS open, bar[2] AS high, bar[3] AS low, bar[4] AS close, bar[5] AS volume,
    CASE
        WHEN known IS NULL THEN 'inserted'
        WHEN revised IS NULL THEN 'kept'
        WHEN known IS NOT DISTINCT FROM revised THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM merged
