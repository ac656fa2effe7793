-- The numeric features and the label of the relation "derived".
numeric_features AS (
    SELECT customer_id, senior_citizen, if(partner = 'Yes', 1, 0) AS partner,
        if(dependents = 'Yes', 1, 0) AS dependents, tenure,
        if(phone_service = 'Yes', 1, 0) AS phone_service,
        if(paperless_billing = 'Yes', 1, 0) AS paperless_billing, monthly_charges,
        total AS total_charges, churned AS churn, num_addon_services, is_new_customer,
        charges_per_tenure_month, has_internet
    FROM derived
)
