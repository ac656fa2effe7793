WITH dates AS (
    SELECT unnest([DATE '2024-07-01', DATE '2024-08-01', DATE '2024-09-01']) AS snapshot_date
),
customers AS (
    FROM dates JOIN (FROM subscribers UNION ALL BY NAME FROM subscriber_updates)
        ON update_id IS NULL OR epoch_us(greatest(changed_at, received_at)) < epoch_us(snapshot_date)
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, customer_id
        ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
),
{{derived}},
{{levels}},
listed AS (
    SELECT snapshot_date, customer_id,
        list_sort(list(column_name || '_' || level_value)) AS indicators
    FROM (UNPIVOT customers ON {{encoded_columns}} INTO NAME column_name VALUE level_value)
    JOIN levels USING (column_name, level_value)
    WHERE level_no > 0
    GROUP BY ALL
),
notices AS (
    SELECT DISTINCT customer_id, 1 AS gave_notice,
        date_trunc('month', make_timestamp(epoch_us(changed_at)))::DATE AS snapshot_date
    FROM subscriber_updates WHERE churn = 'Yes' AND change_type <> 'delete'
)
SELECT snapshot_date, customer_id, update_id, senior_citizen, if(partner = 'Yes', 1, 0) AS partner,
    if(dependents = 'Yes', 1, 0) AS dependents, tenure,
    if(phone_service = 'Yes', 1, 0) AS phone_service,
    if(paperless_billing = 'Yes', 1, 0) AS paperless_billing, monthly_charges,
    total AS total_charges, num_addon_services, is_new_customer, charges_per_tenure_month,
    has_internet, coalesce(indicators, []) AS indicators, coalesce(gave_notice, 0) AS gave_notice
FROM derived
LEFT JOIN listed USING (snapshot_date, customer_id)
LEFT JOIN notices USING (snapshot_date, customer_id)
WHERE churned = 0 AND change_type IS DISTINCT FROM 'delete'
