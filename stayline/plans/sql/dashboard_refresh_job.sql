WITH subscribers AS (SELECT DISTINCT * FROM next_extract),
published AS (
    SELECT 'churn_by_segment.csv' AS file_name, segment_value AS row_key, * FROM ({{churn_drivers}})
    UNION ALL BY NAME
    SELECT 'service_adoption_funnel.csv' AS file_name, num_addon_services::VARCHAR AS row_key, *
    FROM ({{service_adoption_funnel}})
    UNION ALL BY NAME
    SELECT 'cohort_retention.csv' AS file_name, tenure_cohort AS row_key, *
    FROM ({{tenure_cohort_retention}})
    UNION ALL BY NAME
    SELECT 'cltv_by_customer.csv' AS file_name, customer_id AS row_key, *
    FROM ({{cltv_by_customer}})
)
SELECT file_name, segment_type, row_key, customer_count, churn_rate_pct, avg_monthly_charges,
    monthly_charges, churn, churn_probability, predicted_cltv, risk_tier
FROM published
