WITH {{outcomes}}
SELECT customer_id, sales_channel, acquisition_cost,
    monthly_charges * 0.6 * 1.01 / (greatest(risk_score, 0.02) + 0.01) AS discounted_cltv,
    discounted_cltv - acquisition_cost AS net_cltv,
    if(monthly_charges > 0, acquisition_cost / (monthly_charges * 0.6), NULL) AS payback_months
FROM outcomes LEFT JOIN signups USING (customer_id)
WHERE monthly_charges IS NOT NULL
