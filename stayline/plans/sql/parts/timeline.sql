-- The starting records, and each customer's last update at every instant.
timeline AS (
    FROM subscribers
    UNION ALL BY NAME
    (FROM subscriber_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1)
)
