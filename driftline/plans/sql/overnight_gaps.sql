WITH {{final_bars}},
dates AS (SELECT symbol, ts::DATE AS trade_date, list(close ORDER BY ts) AS closes FROM final_bars GROUP BY ALL),
paired AS (SELECT *, lag(closes) OVER (PARTITION BY symbol ORDER BY trade_date) AS earlier FROM dates)
SELECT symbol, trade_date, earlier[-1] AS previous_close, closes[1] AS first_close,
    ln(first_close / previous_close) AS gap,
    first_close < list_min(earlier) OR first_close > list_max(earlier) AS leaves_range
FROM paired
WHERE earlier IS NOT NULL
