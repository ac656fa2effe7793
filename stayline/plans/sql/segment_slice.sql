SELECT segment_value,
    (row_number() OVER (ORDER BY churn_rate_pct DESC, segment_value NULLS LAST))::INTEGER AS bar_no,
    * EXCLUDE (segment_value)
FROM (SELECT payment_method AS segment_value, {{churn_measures}} FROM subscribers GROUP BY ALL)
