WITH {{timeline}},
records AS (
    SELECT customer_id, changed_at, CASE WHEN change_type IS DISTINCT FROM 'delete'
        THEN struct_pack(contract, payment_method, internet_service, monthly_charges, churn)
    END AS record
    FROM timeline
),
changes AS (
    FROM records
    QUALIFY record IS DISTINCT FROM
        lag(record) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
)
SELECT customer_id, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST) AS valid_to,
    record.*
FROM changes QUALIFY record IS NOT NULL
