WITH {{valued}},
sorted AS (
    SELECT tier, count(*) AS n, list(predicted_cltv ORDER BY predicted_cltv) AS v
    FROM (SELECT predicted_cltv, unnest([coalesce(risk_tier, 'No Tier'), 'All']) AS tier FROM valued)
    WHERE predicted_cltv IS NOT NULL GROUP BY tier
)
SELECT tier AS risk_tier, n AS customer_count, list_sum(v) AS total_cltv, v[1] AS min_cltv,
    v[(25 * n + 99) // 100] AS p25, v[(50 * n + 99) // 100] AS p50, v[(75 * n + 99) // 100] AS p75,
    v[(90 * n + 99) // 100] AS p90, v[(99 * n + 99) // 100] AS p99, v[n] AS max_cltv
FROM sorted
