WITH days AS (SELECT DATE '2024-07-01' + range::INTEGER AS report_day FROM range(92)),
records AS (
    SELECT report_day, customer_id, change_type, churn, monthly_charges
    FROM days JOIN (FROM subscribers UNION ALL BY NAME FROM subscriber_updates)
        ON update_id IS NULL OR epoch_us(changed_at) < epoch_us(report_day + 1)
    QUALIFY row_number() OVER (PARTITION BY report_day, customer_id
        ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
),
scores AS (
    SELECT report_day, customer_id, risk_score
    FROM days JOIN (FROM risk_scores UNION ALL BY NAME FROM score_events)
        ON score_id IS NULL OR epoch_us(scored_at) < epoch_us(report_day + 1)
    WHERE risk_score > 0 AND risk_score <= 1
    QUALIFY row_number() OVER (PARTITION BY report_day, customer_id
        ORDER BY scored_at DESC NULLS LAST, score_id DESC) = 1
)
SELECT report_day, coalesce({{tier}}, 'Unscored') AS risk_tier, count(*) AS customer_count,
    coalesce(sum(monthly_charges), 0) AS monthly_revenue
FROM records LEFT JOIN scores USING (report_day, customer_id)
WHERE change_type IS DISTINCT FROM 'delete' AND churn IS DISTINCT FROM 'Yes'
GROUP BY ALL
