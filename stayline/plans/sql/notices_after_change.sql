WITH {{timeline}},
records AS (
    SELECT customer_id, changed_at, CASE WHEN change_type IS DISTINCT FROM 'delete'
        THEN struct_pack(contract, payment_method, internet_service, monthly_charges, churn,
            addons := len(list_filter([online_security, online_backup, device_protection,
                tech_support, streaming_tv, streaming_movies], lambda answer: answer = 'Yes')))
    END AS now, lag(now) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST) AS was
    FROM timeline
),
kinds AS (
    SELECT customer_id, changed_at,
        now.monthly_charges > was.monthly_charges AS price_rise,
        now.monthly_charges < was.monthly_charges AS price_cut,
        now.addons > was.addons AS addon_added, now.addons < was.addons AS addon_dropped,
        now.contract <> was.contract AS contract_change,
        now.payment_method <> was.payment_method AS payment_change,
        now.internet_service <> was.internet_service AS internet_change
    FROM records WHERE was.churn IS DISTINCT FROM 'Yes'
),
firsts AS (
    SELECT customer_id, change_kind, min(changed_at) AS changed_at,
        min(changed_at) + INTERVAL 720 HOURS > (SELECT max(changed_at) FROM subscriber_updates)
            AS is_open
    FROM (UNPIVOT kinds ON COLUMNS(* EXCLUDE (customer_id, changed_at))
        INTO NAME change_kind VALUE happened)
    WHERE happened GROUP BY ALL
),
notices AS (
    SELECT customer_id, min(changed_at) AS notice_at FROM subscriber_updates
    WHERE churn = 'Yes' AND change_type <> 'delete' GROUP BY customer_id
)
SELECT change_kind, count(*) FILTER (NOT is_open) AS customer_count,
    count(*) FILTER (NOT is_open AND notice_at <= changed_at + INTERVAL 720 HOURS) AS noticed_count,
    noticed_count / nullif(customer_count, 0) AS notice_rate,
    count(*) FILTER (is_open) AS open_count
FROM firsts LEFT JOIN notices USING (customer_id)
WHERE notice_at IS NULL OR notice_at > changed_at
GROUP BY change_kind
