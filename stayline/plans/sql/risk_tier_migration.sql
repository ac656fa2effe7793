WITH monthly AS (
    SELECT customer_id, date_trunc('month', timezone('UTC', scored_at))::DATE AS score_month,
        {{tier}} AS tier
    FROM score_events WHERE risk_score > 0 AND risk_score <= 1
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, score_month ORDER BY scored_at DESC, score_id DESC) = 1
)
SELECT this.score_month, coalesce(earlier.tier, 'Unscored') AS from_tier, this.tier AS to_tier,
    count(*) AS customer_count,
    count(*) / sum(count(*)) OVER (PARTITION BY this.score_month, earlier.tier) AS move_share
FROM monthly this LEFT JOIN monthly earlier
    ON this.customer_id = earlier.customer_id
    AND this.score_month = earlier.score_month + INTERVAL 1 MONTH
GROUP BY this.score_month, earlier.tier, this.tier
