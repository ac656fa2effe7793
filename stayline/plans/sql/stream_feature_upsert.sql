WITH {{deciding_updates}},
customers AS (FROM deciding WHERE change_type <> 'delete'),
{{derived}}
SELECT customer_id, update_id, changed_at, tenure, monthly_charges, total AS total_charges,
    num_addon_services, is_new_customer, charges_per_tenure_month, has_internet, churned AS churn
FROM derived
