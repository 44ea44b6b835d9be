WITH {{final_bars}}
SELECT symbol, interval_minutes, time_bucket(to_minutes(interval_minutes), bar.ts) AS ts,
    arg_min(open, bar.ts) FILTER (isfinite(open)) AS open,
    max(high) FILTER (isfinite(high)) AS high,
    min(low) FILTER (isfinite(low)) AS low,
    arg_max(close, bar.ts) AS close,
    coalesce(sum(volume) FILTER (isfinite(volume) AND volume >= 0), 0) AS volume,
    count(*) AS bar_count
FROM final_bars AS bar, unnest([5, 60, 1440]) AS lengths(interval_minutes)
GROUP BY 1, 2, 3
