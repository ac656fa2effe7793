WITH {{valued}}
SELECT count(*) AS total_customers, avg(if(churn = 'Yes', 1, 0)) AS overall_churn_rate,
    sum(monthly_charges) FILTER (risk_tier = 'High Risk') AS revenue_at_risk,
    avg(predicted_cltv) FILTER (risk_tier = 'High Risk') AS avg_cltv_high_risk,
    count(*) FILTER (risk_tier = 'Low Risk') AS low_risk_count,
    count(*) FILTER (risk_tier = 'Medium Risk') AS medium_risk_count,
    count(*) FILTER (risk_tier = 'High Risk') AS high_risk_count,
    count(*) FILTER (risk_tier IS NULL) AS untiered_count
FROM valued
