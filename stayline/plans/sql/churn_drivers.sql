WITH customers AS (FROM subscribers),
{{segmented}}
SELECT segment_type, segment_value, {{churn_measures}} FROM segmented GROUP BY ALL
