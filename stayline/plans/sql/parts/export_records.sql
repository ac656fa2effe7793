-- Every export line with its status and typed values.
split_lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){21}') THEN
            list_transform(
                regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f))
        END AS unquoted
    FROM export_lines
),
field_lists AS (
    SELECT *,
        list_transform(unquoted, lambda v: if(
            v IN ('', 'NA', 'N/A', 'n/a', '#N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan'),
            NULL, v)) AS f,
        list_transform(unquoted, lambda v: if(
            regexp_full_match(v, ' *[+-]?[0-9]+ *'), try_cast(v AS INTEGER), NULL)) AS integers,
        list_transform(unquoted, lambda v: if(
            regexp_full_match(v, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(v AS DOUBLE)),
            try_cast(v AS DOUBLE), NULL)) AS decimals
    FROM split_lines
),
export_records AS (
    SELECT f[1] AS customer_id, f[2] AS gender, integers[3] AS senior_citizen, f[4] AS partner,
        f[5] AS dependents, integers[6] AS tenure, f[7] AS phone_service, f[8] AS multiple_lines,
        f[9] AS internet_service, f[10] AS online_security, f[11] AS online_backup,
        f[12] AS device_protection, f[13] AS tech_support, f[14] AS streaming_tv,
        f[15] AS streaming_movies, f[16] AS contract, f[17] AS paperless_billing,
        f[18] AS payment_method, decimals[19] AS monthly_charges,
        coalesce(decimals[20], 0) AS total_charges, f[21] AS churn,
        file_name, line_no, line_id, decimals[20] IS NULL AS total_zeroed,
        CASE
            WHEN line_no = 1 OR regexp_full_match(line_text, ' *') THEN 'skipped'
            WHEN f IS NULL THEN 'malformed'
            WHEN f[1] IS NULL THEN 'missing_id'
            WHEN (f[3] IS NOT NULL AND integers[3] IS NULL)
                OR (f[6] IS NOT NULL AND integers[6] IS NULL)
                OR (f[19] IS NOT NULL AND decimals[19] IS NULL) THEN 'bad_number'
            ELSE 'loaded'
        END AS status
    FROM field_lists
),
loaded AS (SELECT * EXCLUDE (status, total_zeroed) FROM export_records WHERE status = 'loaded')
