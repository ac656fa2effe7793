-- A customer's mean rank among all, less that within its class, counts the other class below it.
WITH live AS (
    SELECT customer_id, last(risk_score ORDER BY scored_at, score_id) AS live
    FROM score_events WHERE risk_score BETWEEN 0 AND 1 GROUP BY customer_id
),
rated AS (
    UNPIVOT (
        SELECT DISTINCT customer_id, if(churn = 'Yes', 1, 0) AS churned, risk_score AS standing,
            live.live
        FROM risk_scores JOIN live USING (customer_id) JOIN next_extract USING (customer_id)
        WHERE risk_score BETWEEN 0 AND 1
    ) ON standing, live INTO NAME rater VALUE score
),
shares AS (
    SELECT *, (rank() OVER everyone + count(*) OVER everyone - rank() OVER own - count(*) OVER own)
        / 2 / nullif(count(*) OVER (PARTITION BY rater)
            - count(*) OVER (PARTITION BY rater, churned), 0) AS below
    FROM rated
    WINDOW everyone AS (PARTITION BY rater ORDER BY score),
        own AS (PARTITION BY rater, churned ORDER BY score)
),
placements AS (
    SELECT churned, sum(if(churned = 1, below, 1 - below)) FILTER (rater = 'standing') AS was,
        sum(if(churned = 1, below, 1 - below)) FILTER (rater = 'live') AS now
    FROM shares GROUP BY customer_id, churned
)
SELECT count(*) AS customer_count, avg(was) FILTER (churned = 1) AS standing_auc,
    avg(now) FILTER (churned = 1) AS live_auc, live_auc - standing_auc AS auc_gain,
    sqrt(var_samp(now - was) FILTER (churned = 1) / sum(churned)
        + var_samp(now - was) FILTER (churned = 0) / sum(1 - churned)) AS standard_error
FROM placements
