WITH {{valued}}
SELECT risk_tier, list_position(['Low Risk', 'Medium Risk', 'High Risk'], risk_tier) AS tier_no,
    count(*) AS customer_count, round(avg(predicted_cltv), 2) AS avg_predicted_cltv,
    round(sum(coalesce(monthly_charges, 0)), 2) AS total_revenue_at_risk
FROM valued WHERE risk_tier IS NOT NULL GROUP BY risk_tier
