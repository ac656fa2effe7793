WITH {{valued}}
SELECT customer_id, row_number() OVER w AS place, predicted_cltv, s.monthly_charges,
    sum(s.monthly_charges) OVER w AS running_revenue,
    sum(s.monthly_charges) OVER w / sum(s.monthly_charges) OVER () AS running_share
FROM valued JOIN subscribers s USING (customer_id)
WHERE risk_tier = 'High Risk' AND s.churn IS DISTINCT FROM 'Yes' AND s.monthly_charges > 0
WINDOW w AS (ORDER BY predicted_cltv DESC, customer_id)
