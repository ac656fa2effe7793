-- Every subscriber's value and tier. Adding and taking away 1.5 * 2^52 leaves the nearest whole
-- number, halves going to the even one.
customers AS (SELECT * FROM subscribers LEFT JOIN risk_scores USING (customer_id)),
{{derived}},
exact_values AS (
    SELECT customer_id, tenure, churn, {{tier}} AS risk_tier, monthly_charges,
        total AS total_charges, risk_score AS churn_probability,
        monthly_charges * 0.6 / if(risk_score < 0.02, 0.02, risk_score) AS predicted_cltv
    FROM derived
),
valued AS (
    SELECT customer_id, tenure, churn, risk_tier,
        ((COLUMNS('charges|probability|cltv') * 100 + 6755399441055744e0) - 6755399441055744e0)
            / 100
    FROM exact_values
)
