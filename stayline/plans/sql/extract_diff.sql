WITH cells AS (
    SELECT customer_id, side, unnest(names) AS name, generate_subscripts(names, 1) AS place,
        unnest([gender, senior_citizen::VARCHAR, partner, dependents, phone_service,
            multiple_lines, internet_service, online_security, online_backup, device_protection,
            tech_support, streaming_tv, streaming_movies, contract, paperless_billing,
            payment_method, if(monthly_charges = 0, 0, monthly_charges)::VARCHAR, churn]) AS value
    FROM (
        SELECT *, 'before' AS side FROM subscribers UNION SELECT *, 'after' FROM next_extract
    ), (
        SELECT ['gender', 'senior_citizen', 'partner', 'dependents', 'phone_service',
            'multiple_lines', 'internet_service', 'online_security', 'online_backup',
            'device_protection', 'tech_support', 'streaming_tv', 'streaming_movies', 'contract',
            'paperless_billing', 'payment_method', 'monthly_charges', 'churn'] AS names
    )
),
compared AS (
    SELECT customer_id, name, place, count(DISTINCT [value]) > 1 AS differs,
        CASE WHEN count(*) = 2 THEN 'changed' WHEN min(side) = 'after' THEN 'added'
            ELSE 'removed' END AS change_kind
    FROM cells GROUP BY customer_id, name, place
)
SELECT customer_id, change_kind,
    coalesce(list(name ORDER BY place) FILTER (differs), []) AS changed_columns
FROM compared
GROUP BY customer_id, change_kind
HAVING change_kind <> 'changed' OR bool_or(differs)
