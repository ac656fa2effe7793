WITH per_customer AS (
    SELECT timezone('UTC', changed_at)::DATE AS change_day, contract, customer_id,
        count(*) AS updates, count(*) FILTER (churn = 'Yes') AS notices,
        max(monthly_charges) FILTER (churn = 'Yes') AS bill
    FROM (SELECT DISTINCT * FROM subscriber_updates WHERE change_type <> 'delete')
    GROUP BY ALL
)
SELECT change_day, contract, sum(updates)::BIGINT AS update_count,
    sum(notices)::BIGINT AS notice_count, count(*) FILTER (notices > 0) AS notice_customers,
    coalesce(sum(bill), 0) AS notice_revenue
FROM per_customer GROUP BY ALL
