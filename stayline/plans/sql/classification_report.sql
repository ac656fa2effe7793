WITH {{outcomes}},
counts AS (
    SELECT class_name, count(*) FILTER (churned = class) AS actual,
        count(*) FILTER ((risk_score > 0.5)::INTEGER = class) AS predicted,
        count(*) FILTER (churned = class AND (risk_score > 0.5)::INTEGER = class) AS hits
    FROM (VALUES ('no_churn', 0), ('churn', 1)) classes(class_name, class)
    LEFT JOIN outcomes ON true
    GROUP BY class_name
)
SELECT class_name,
    round_even(1000 * hits / greatest(predicted, 1), 0) / 1000 AS precision_score,
    round_even(1000 * hits / greatest(actual, 1), 0) / 1000 AS recall_score,
    round_even(2000 * hits / greatest(actual + predicted, 1), 0) / 1000 AS f1_score
FROM counts
