WITH customers AS (FROM subscribers),
{{derived}}
SELECT grouping(contract, payment_method, internet_service, cohort_no)::INTEGER AS rolled_up,
    contract, payment_method, internet_service, cohort_no, count(*) AS customer_count,
    sum(churned)::BIGINT AS churned_count, avg(churned) AS churn_rate,
    sum(coalesce(monthly_charges, 0)) AS monthly_revenue
FROM derived
GROUP BY CUBE (contract, payment_method, internet_service, cohort_no)
HAVING count(*) > 0
