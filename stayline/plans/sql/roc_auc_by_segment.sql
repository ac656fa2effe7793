-- The rank-sum form of the statistic, with mean ranks for ties.
WITH {{outcomes}},
customers AS (FROM outcomes),
{{segmented}},
ranks AS (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mean_rank
    FROM (FROM segmented UNION ALL SELECT *, 'All', 'All' FROM outcomes)
    WINDOW w AS (PARTITION BY segment_type, segment_value ORDER BY risk_score)
)
SELECT segment_type, segment_value, sum(churned)::BIGINT AS churner_count,
    sum(1 - churned)::BIGINT AS stayer_count,
    (sum(churned * mean_rank) - churner_count * (churner_count + 1) / 2)
        / nullif(churner_count * stayer_count, 0) AS roc_auc
FROM ranks GROUP BY segment_type, segment_value
