WITH {{counted_contacts}}
SELECT campaign, {{tier}} AS risk_tier, {{lift_measures}}
FROM counted LEFT JOIN risk_scores USING (customer_id) GROUP BY campaign, risk_tier
