WITH known AS (
    SELECT DISTINCT unnest(range(1, 12)) AS place, unnest([{{encoded_columns}}]) AS level
    FROM subscribers
),
positions AS (
    SELECT * FROM known WHERE level IS NOT NULL
    QUALIFY level > min(level) OVER (PARTITION BY place)
),
given AS (
    SELECT DISTINCT customer_id, unnest(range(1, 12)) AS place,
        unnest([{{encoded_columns}}]) AS level,
        unnest(['gender', 'multiple_lines', 'internet_service', 'contract', 'payment_method',
            'online_security', 'online_backup', 'device_protection', 'tech_support',
            'streaming_tv', 'streaming_movies']) AS name
    FROM next_extract
),
encoded AS (
    SELECT customer_id,
        list(if(given.level = positions.level, 1, 0) ORDER BY place, positions.level) AS bits
    FROM given JOIN positions USING (place) GROUP BY customer_id
),
unseen AS (
    SELECT customer_id, list(name ORDER BY place) AS names
    FROM given ANTI JOIN known USING (place, level) WHERE level IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, coalesce(bits, []) AS indicator_values, coalesce(names, []) AS unseen_columns
FROM (SELECT DISTINCT customer_id FROM next_extract)
LEFT JOIN encoded USING (customer_id) LEFT JOIN unseen USING (customer_id)
