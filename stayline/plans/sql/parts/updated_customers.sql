{{deciding_updates}},
customers AS (
    SELECT *, NULL::BIGINT AS last_update_id
    FROM subscribers ANTI JOIN deciding USING (customer_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (update_id, changed_at, received_at, change_type), update_id AS last_update_id
    FROM deciding
    WHERE change_type <> 'delete'
)
