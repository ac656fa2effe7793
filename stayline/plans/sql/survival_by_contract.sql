WITH months AS (
    SELECT contract, tenure,
        (sum(count(*)) OVER (PARTITION BY contract ORDER BY tenure DESC))::BIGINT AS at_risk_count,
        count(*) FILTER (churn = 'Yes') AS churned_count,
        count(*) FILTER (churn IS DISTINCT FROM 'Yes') AS censored_count
    FROM subscribers WHERE tenure >= 0 GROUP BY contract, tenure
)
SELECT *, churned_count / at_risk_count AS hazard,
    product(1 - churned_count / at_risk_count) OVER (PARTITION BY contract ORDER BY tenure)
        AS survival
FROM months
