WITH banded AS (
    SELECT *, 1 + 10 * (rank() OVER (PARTITION BY internet_service ORDER BY monthly_charges) - 1)
        // count(*) OVER (PARTITION BY internet_service) AS band
    FROM subscribers WHERE monthly_charges IS NOT NULL
)
SELECT internet_service, band::INTEGER AS price_band, count(*) AS customer_count,
    min(monthly_charges) AS min_charge, max(monthly_charges) AS max_charge,
    avg(if(churn = 'Yes', 1, 0)) AS churn_rate
FROM banded GROUP BY ALL
