-- The relation "customers" with what each record implies.
billed AS (
    SELECT *,
        coalesce(CASE WHEN regexp_full_match(total_charges::VARCHAR,
                ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(total_charges AS DOUBLE))
            THEN try_cast(total_charges AS DOUBLE) END, 0) AS total
    FROM customers
),
derived AS (
    SELECT *,
        if(churn = 'Yes', 1, 0) AS churned,
        if(online_security = 'Yes', 1, 0) + if(online_backup = 'Yes', 1, 0)
            + if(device_protection = 'Yes', 1, 0) + if(tech_support = 'Yes', 1, 0)
            + if(streaming_tv = 'Yes', 1, 0) + if(streaming_movies = 'Yes', 1, 0)
            AS num_addon_services,
        if(tenure <= 6, 1, 0) AS is_new_customer,
        total / if(tenure = 0, 1, tenure) AS charges_per_tenure_month,
        if(internet_service = 'No', 0, 1) AS has_internet,
        (5 - len(list_filter([6, 12, 24, 48], lambda months: tenure <= months)))::INTEGER
            AS cohort_no,
        ['1. 0-6 mo (new)', '2. 7-12 mo', '3. 13-24 mo', '4. 25-48 mo', '5. 49+ mo (loyal)']
            [cohort_no] AS tenure_cohort
    FROM billed
)
