-- The chance of still being there is multiplied out for each of the 36 months, and added up.
WITH curve AS (
    SELECT contract, tenure, count(*) FILTER (churn = 'Yes')
        / sum(count(*)) OVER (PARTITION BY contract ORDER BY tenure DESC) AS hazard
    FROM subscribers WHERE tenure >= 0 GROUP BY contract, tenure
),
chances AS (
    SELECT now.contract, now.tenure, month, coalesce(product(1 - later.hazard), 1) AS chance
    FROM (SELECT *, unnest(range(36)) AS month FROM curve) now
    LEFT JOIN curve later ON later.contract IS NOT DISTINCT FROM now.contract
        AND later.tenure > now.tenure AND later.tenure <= now.tenure + month
    GROUP BY ALL
),
outlook AS (SELECT contract, tenure, sum(chance) AS expected_months FROM chances GROUP BY ALL)
SELECT customer_id, s.contract, s.tenure, expected_months,
    monthly_charges * 0.6 * expected_months AS survival_cltv
FROM subscribers s JOIN outlook o
    ON s.contract IS NOT DISTINCT FROM o.contract AND s.tenure = o.tenure
WHERE churn IS DISTINCT FROM 'Yes'
