WITH {{outcomes}},
won AS (
    SELECT sales_channel, acquisition_cost AS cost,
        monthly_charges * 0.6 * 1.01 / (greatest(risk_score, 0.02) + 0.01) AS worth
    FROM outcomes JOIN signups USING (customer_id)
    WHERE monthly_charges IS NOT NULL AND acquisition_cost IS NOT NULL
)
SELECT sales_channel, count(*) AS customer_count, avg(cost) AS avg_acquisition_cost,
    avg(worth) AS avg_discounted_cltv, sum(worth) / nullif(sum(cost), 0) AS value_to_cost,
    avg(if(worth < cost, 1, 0)) AS loss_making_share
FROM won GROUP BY sales_channel
