WITH {{updated_customers}},
{{segmented}}
SELECT segment_type, segment_value, {{churn_measures}} FROM segmented GROUP BY ALL
