WITH {{valued}}
SELECT risk_tier, round(churn_probability * 100)::INTEGER // 5 * 5 AS probability_from_pct,
    floor(predicted_cltv / 25)::BIGINT * 25 AS cltv_from, count(*) AS customer_count,
    avg(churn_probability) AS avg_probability, avg(predicted_cltv) AS avg_cltv
FROM valued WHERE risk_tier IS NOT NULL AND predicted_cltv IS NOT NULL GROUP BY ALL
