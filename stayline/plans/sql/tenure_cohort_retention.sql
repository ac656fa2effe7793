WITH customers AS (FROM subscribers),
{{derived}}
SELECT tenure_cohort, {{churn_measures}} FROM derived GROUP BY ALL
