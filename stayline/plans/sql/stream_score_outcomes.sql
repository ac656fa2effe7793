WITH judged AS (
    SELECT timezone('UTC', scored_at)::DATE AS score_day, {{tier}} AS risk_tier,
        EXISTS (
            FROM subscriber_updates u
            WHERE u.customer_id = s.customer_id AND churn = 'Yes' AND change_type <> 'delete'
                AND changed_at > scored_at AND changed_at <= scored_at + INTERVAL 720 HOUR
        ) AS is_followed
    FROM (SELECT DISTINCT * FROM score_events WHERE risk_score > 0 AND risk_score <= 1) s
)
SELECT score_day, risk_tier, count(*) AS score_count,
    count(*) FILTER (is_followed) AS followed_count, avg(is_followed::INTEGER) AS followed_rate
FROM judged GROUP BY ALL
