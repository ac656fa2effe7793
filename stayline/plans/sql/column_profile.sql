WITH texts AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT * EXCLUDE (senior_citizen, tenure, monthly_charges) FROM subscribers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
),
numbers AS (
    FROM (
        SELECT senior_citizen::DOUBLE AS senior_citizen, tenure::DOUBLE AS tenure, monthly_charges
        FROM subscribers
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    count(value) AS distinct_count,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    max(n) FILTER (value IS NOT NULL) AS top_count, max(length(value))::INTEGER AS max_length
FROM texts GROUP BY column_name
UNION ALL BY NAME
SELECT column_name, count(*) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM numbers GROUP BY column_name
