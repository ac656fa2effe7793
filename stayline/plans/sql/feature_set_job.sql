WITH customers AS (FROM subscribers),
{{derived}},
{{numeric_features}},
{{levels}},
listed AS (
    SELECT customer_id, list_sort(list(column_name || '_' || level_value)) AS indicators
    FROM answers JOIN levels USING (column_name, level_value)
    WHERE level_no > 0
    GROUP BY customer_id
)
SELECT * REPLACE (coalesce(indicators, []) AS indicators)
FROM numeric_features LEFT JOIN listed USING (customer_id)
