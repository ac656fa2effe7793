-- Each known customer's first assignment to each campaign.
counted AS (
    SELECT campaign, customer_id, arm, offer_cost, if(churn = 'Yes', 1, 0) AS churned
    FROM retention_contacts JOIN next_extract USING (customer_id)
    WHERE arm IN ('offer', 'control')
    QUALIFY row_number() OVER (
        PARTITION BY campaign, customer_id ORDER BY assigned_at, contact_id) = 1
)
