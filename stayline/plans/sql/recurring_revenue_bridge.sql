WITH earlier AS (FROM subscribers WHERE churn IS DISTINCT FROM 'Yes'),
later AS (SELECT DISTINCT * FROM next_extract WHERE churn IS DISTINCT FROM 'Yes'),
moved AS (
    SELECT coalesce(e.monthly_charges, 0) AS was, coalesce(l.monthly_charges, 0) AS now,
        CASE
            WHEN l.customer_id IS NULL THEN 'lost'
            WHEN l.customer_id NOT IN (SELECT customer_id FROM subscribers) THEN 'new'
            WHEN e.customer_id IS NULL THEN 'won_back'
            WHEN now > was THEN 'expanded'
            WHEN now < was THEN 'contracted'
            ELSE 'unchanged'
        END AS movement
    FROM earlier e FULL JOIN later l ON e.customer_id = l.customer_id
)
SELECT movement, count(*) AS customer_count, sum(was) AS revenue_before, sum(now) AS revenue_after
FROM moved GROUP BY movement
