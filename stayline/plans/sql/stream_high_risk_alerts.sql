SELECT score_id, customer_id, scored_at, risk_score,
    lag(risk_score) OVER (PARTITION BY customer_id ORDER BY scored_at, score_id) AS previous_score
FROM (SELECT DISTINCT * FROM score_events WHERE risk_score BETWEEN 0 AND 1)
QUALIFY risk_score > 0.6 AND coalesce(previous_score, 0) <= 0.6
