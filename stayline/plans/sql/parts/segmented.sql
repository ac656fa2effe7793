-- The relation "customers" once per reporting dimension.
segmented AS (
    SELECT *,
        unnest(['Contract Type', 'Payment Method', 'Internet Service']) AS segment_type,
        unnest([contract, payment_method, internet_service]) AS segment_value
    FROM customers
)
