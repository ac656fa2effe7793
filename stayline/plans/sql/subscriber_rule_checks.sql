WITH customers AS (FROM subscribers),
{{derived}},
checked AS (
    SELECT customer_id,
        coalesce(churn, '') NOT IN ('Yes', 'No') AS churn_not_binary,
        len(list_filter([partner, dependents, phone_service, paperless_billing],
            lambda flag: flag IN ('Yes', 'No'))) < 4 AS flag_not_binary,
        coalesce(tenure, -1) < 0 AS tenure_invalid,
        coalesce(monthly_charges, -1) < 0 AS monthly_charges_invalid,
        tenure > 0 AND NOT coalesce(isfinite(try_cast(total_charges AS DOUBLE))
            AND regexp_full_match(total_charges,
                ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'), false)
            AS total_charges_lost,
        internet_service = 'No' AND num_addon_services > 0 AS addon_without_internet,
        phone_service = 'No' AND multiple_lines = 'Yes' AS lines_without_phone
    FROM derived
    -- One row of nulls, so that every rule is listed even without subscribers.
    UNION ALL BY NAME SELECT NULL AS customer_id
)
SELECT rule_name, count(*) FILTER (fails) AS failed_count,
    count(*) FILTER (fails) / nullif(count(customer_id), 0) AS failed_share,
    min(customer_id) FILTER (fails) AS first_customer_id
FROM checked UNPIVOT INCLUDE NULLS (fails FOR rule_name IN (COLUMNS(* EXCLUDE (customer_id))))
GROUP BY rule_name
