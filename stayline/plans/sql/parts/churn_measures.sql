count(*) AS customer_count,
((20000 * count(*) FILTER (churn = 'Yes') + count(*)) // (2 * count(*))) / 100 AS churn_rate_pct,
round(avg(monthly_charges), 2) AS avg_monthly_charges
