-- The subscribers whose score is a probability.
outcomes AS (
    SELECT *, if(churn = 'Yes', 1, 0) AS churned
    FROM subscribers JOIN risk_scores USING (customer_id)
    WHERE risk_score BETWEEN 0 AND 1
)
