WITH {{trailing_closes}},
labels AS (SELECT symbol, ts, arg_max(is_anomaly, review_id) AS truth FROM anomaly_reviews WHERE is_anomaly IS NOT NULL
    GROUP BY ALL),
judged AS (
    SELECT truth,
        CASE WHEN list_max(closes) - list_min(closes) > 1e-9
            THEN abs(close - list_avg(closes)) / list_stddev_samp(closes) - 1e-9 ELSE 0
        END AS size
    FROM trailing_closes JOIN labels USING (symbol, ts)
)
SELECT threshold,
    count(*) FILTER (size > threshold AND truth) AS true_positives,
    count(*) FILTER (size > threshold AND NOT truth) AS false_positives,
    count(*) FILTER (size <= threshold AND truth) AS false_negatives,
    count(*) FILTER (size <= threshold AND NOT truth) AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
    true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM unnest([1, 1.25, 1.5, 1.75, 2]::DOUBLE[]) AS limits(threshold) LEFT JOIN judged ON true
GROUP BY threshold
