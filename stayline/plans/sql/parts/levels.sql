-- Each subscriber's encoded attributes, and the vocabulary that they make.
answers AS (
    UNPIVOT subscribers ON {{encoded_columns}} INTO NAME column_name VALUE level_value
),
levels AS (
    SELECT column_name, level_value,
        (row_number() OVER (PARTITION BY column_name ORDER BY level_value) - 1)::INTEGER
            AS level_no,
        count(*) AS customer_count
    FROM answers
    GROUP BY column_name, level_value
)
