WITH customers AS (FROM subscribers),
{{derived}},
{{numeric_features}},
{{levels}},
cells AS (
    SELECT customer_id, column_name AS source, 0 AS level_no, column_name, cell
    FROM (SELECT customer_id, COLUMNS(* EXCLUDE customer_id)::DOUBLE FROM numeric_features)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE customer_id)))
    UNION ALL
    SELECT subscribers.customer_id, levels.column_name, level_no,
        levels.column_name || '_' || levels.level_value, if(answers.customer_id IS NULL, 0, 1)
    FROM subscribers CROSS JOIN levels
    LEFT JOIN answers USING (customer_id, column_name, level_value)
    WHERE level_no > 0
)
SELECT row_number() OVER (ORDER BY list_position([
        'senior_citizen', 'partner', 'dependents', 'tenure', 'phone_service', 'paperless_billing',
        'monthly_charges', 'total_charges', 'churn', 'num_addon_services', 'is_new_customer',
        'charges_per_tenure_month', 'has_internet', 'gender', 'multiple_lines', 'internet_service',
        'contract', 'payment_method', 'online_security', 'online_backup', 'device_protection',
        'tech_support', 'streaming_tv', 'streaming_movies'], source), level_no)::INTEGER
        AS column_no,
    column_name, list(customer_id ORDER BY customer_id)[:5] AS preview_ids,
    list(cell ORDER BY customer_id)[:5] AS preview_values, count(cell) AS value_count,
    avg(cell) AS mean_value
FROM cells
GROUP BY source, level_no, column_name
