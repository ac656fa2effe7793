WITH {{export_records}},
customers AS (FROM loaded),
{{derived}},
{{segmented}}
SELECT 'churn_by_segment' AS report_name, segment_type, segment_value, {{churn_measures}}
FROM segmented GROUP BY ALL
UNION ALL
SELECT 'service_adoption_funnel', 'num_addon_services', num_addon_services::VARCHAR,
    {{churn_measures}}
FROM (SELECT * REPLACE (NULL::DOUBLE AS monthly_charges) FROM derived) GROUP BY ALL
UNION ALL
SELECT 'cohort_retention', 'tenure_cohort', tenure_cohort, {{churn_measures}}
FROM derived GROUP BY ALL
