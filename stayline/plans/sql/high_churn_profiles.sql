WITH {{discrete_cells}},
met AS (
    SELECT customer_id, churned, column_name || '=' || level AS term
    FROM cells WHERE level IS NOT NULL
),
covered AS (
    SELECT term AS profile, churned FROM met
    UNION ALL
    SELECT a.term || ' & ' || b.term, a.churned
    FROM met a JOIN met b USING (customer_id) WHERE a.term < b.term
    UNION ALL
    SELECT a.term || ' & ' || b.term || ' & ' || c.term, a.churned
    FROM met a JOIN met b USING (customer_id) JOIN met c USING (customer_id)
    WHERE a.term < b.term AND b.term < c.term
),
overall AS (SELECT count(*) AS n, count(*) FILTER (churn = 'Yes') AS churners FROM subscribers)
SELECT profile, count(*) AS customer_count, sum(churned)::BIGINT AS churned_count,
    avg(churned) AS churn_rate, avg(churned) / (SELECT churners / n FROM overall) AS lift
FROM covered
GROUP BY profile
HAVING sum(churned) > 0 AND 100 * count(*) >= (SELECT n FROM overall)
    AND sum(churned) * (SELECT n FROM overall) >= 2 * count(*) * (SELECT churners FROM overall)
