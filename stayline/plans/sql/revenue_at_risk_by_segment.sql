WITH customers AS (
    SELECT *, coalesce(monthly_charges, 0) AS bill, risk_score > 0.6 AND risk_score <= 1 AS is_high
    FROM subscribers LEFT JOIN risk_scores USING (customer_id)
),
{{segmented}}
SELECT segment_type, segment_value, count(*) AS customer_count, sum(bill) AS monthly_revenue,
    count(*) FILTER (is_high) AS high_risk_count, sum(if(is_high, bill, 0)) AS high_risk_revenue,
    sum(if(risk_score BETWEEN 0 AND 1, bill * risk_score, 0)) AS expected_loss
FROM segmented GROUP BY ALL
