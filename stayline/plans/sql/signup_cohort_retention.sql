WITH followed AS (
    SELECT date_trunc('month', signed_up_on)::DATE AS cohort_month, cancelled_on,
        unnest(range(date_diff('month', signed_up_on, DATE '2024-06-30') + 1))::INTEGER AS month_no
    FROM signups
    WHERE signed_up_on <= DATE '2024-06-30' AND coalesce(cancelled_on >= signed_up_on, true)
)
SELECT cohort_month, month_no, count(*) AS cohort_size,
    count(*) FILTER (cancelled_on IS NULL OR cancelled_on >= cohort_month + to_months(month_no + 1))
        AS retained_count,
    retained_count / cohort_size AS retention_rate
FROM followed GROUP BY cohort_month, month_no
