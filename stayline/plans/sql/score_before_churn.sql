WITH notices AS (
    SELECT customer_id, min(changed_at) AS notice_at FROM subscriber_updates
    WHERE churn = 'Yes' AND change_type <> 'delete' GROUP BY customer_id
)
SELECT n.customer_id, notice_at, max(scored_at) AS last_scored_at,
    last(risk_score ORDER BY scored_at, score_id) AS last_score,
    last({{tier}} ORDER BY scored_at, score_id) AS last_tier,
    ((epoch_us(notice_at) - epoch_us(min(scored_at) FILTER (risk_score > 0.6)))
        // 86400000000)::INTEGER AS warning_days
FROM notices n LEFT JOIN score_events s
    ON n.customer_id = s.customer_id AND scored_at < notice_at
    AND risk_score > 0 AND risk_score <= 1
GROUP BY n.customer_id, notice_at
