WITH current_scores AS (
    FROM (FROM score_events UNION ALL BY NAME FROM risk_scores)
    WHERE risk_score > 0 AND risk_score <= 1
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY scored_at DESC NULLS LAST, score_id DESC) = 1
)
SELECT {{tier}} AS risk_tier, count(*) AS customer_count,
    coalesce(sum(monthly_charges), 0) AS monthly_revenue,
    avg(monthly_charges * 0.6 / greatest(risk_score, 0.02)) AS avg_predicted_cltv
FROM subscribers JOIN current_scores USING (customer_id) GROUP BY ALL
