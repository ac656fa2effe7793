WITH {{outcomes}},
counts AS (
    SELECT threshold_pct::INTEGER AS threshold_pct,
        count(*) FILTER (churned = 1) AS true_positives,
        count(*) FILTER (churned = 0) AS false_positives, avg(churned) AS precision_score,
        coalesce(sum(monthly_charges) FILTER (churned = 1), 0) AS caught_revenue
    FROM range(101) thresholds(threshold_pct) LEFT JOIN outcomes ON risk_score > threshold_pct / 100
    GROUP BY ALL
)
SELECT threshold_pct, true_positives, false_positives,
    true_positives / (SELECT nullif(sum(churned), 0) FROM outcomes) AS recall_score,
    false_positives / (SELECT nullif(sum(1 - churned), 0) FROM outcomes) AS false_positive_rate,
    precision_score, caught_revenue
FROM counts
