WITH customers AS (FROM subscribers),
{{derived}},
{{numeric_features}},
cells AS (
    FROM (SELECT customer_id, COLUMNS(* EXCLUDE (customer_id))::DOUBLE FROM numeric_features)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (customer_id))))
)
SELECT a.name AS feature_a, b.name AS feature_b, count(a.value + b.value) AS pair_count,
    nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
FROM cells a JOIN cells b ON a.customer_id = b.customer_id AND a.name < b.name
GROUP BY ALL
