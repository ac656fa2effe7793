-- One row per subscriber and discrete attribute, nulls included.
cells AS (
    SELECT customer_id, if(churn = 'Yes', 1, 0) AS churned, column_name, level
    FROM (SELECT * REPLACE (senior_citizen::VARCHAR AS senior_citizen) FROM subscribers)
    UNPIVOT INCLUDE NULLS (level FOR column_name IN (
        senior_citizen, partner, dependents, phone_service, paperless_billing, {{encoded_columns}}))
)
