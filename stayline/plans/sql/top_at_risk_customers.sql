WITH {{valued}}
SELECT (row_number() OVER (ORDER BY predicted_cltv DESC NULLS LAST, customer_id))::INTEGER AS place,
    customer_id, tenure, monthly_charges, churn_probability, predicted_cltv
FROM valued WHERE risk_tier = 'High Risk'
QUALIFY place <= 20
