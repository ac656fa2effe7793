WITH {{outcomes}},
placed AS (
    SELECT *, (1 + 10 * (row_number() OVER (ORDER BY risk_score DESC, customer_id) - 1)
        // count(*) OVER ())::INTEGER AS decile
    FROM outcomes
)
SELECT decile, count(*) AS customer_count, sum(churned)::BIGINT AS churner_count,
    min(risk_score) AS min_score,
    sum(sum(churned)) OVER (ORDER BY decile) / (SELECT nullif(sum(churned), 0) FROM outcomes)
        AS captured_share,
    avg(churned) / (SELECT nullif(avg(churned), 0) FROM outcomes) AS lift
FROM placed GROUP BY decile
