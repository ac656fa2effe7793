WITH customers AS (FROM subscribers),
{{segmented}}
SELECT (row_number() OVER (
    ORDER BY churn_rate_pct DESC, segment_type, segment_value NULLS LAST))::INTEGER AS place, *
FROM (SELECT segment_type, segment_value, {{churn_measures}} FROM segmented GROUP BY ALL)
QUALIFY place <= 8
