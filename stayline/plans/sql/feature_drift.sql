WITH binned AS (
    SELECT * EXCLUDE (customer_id, total_charges) REPLACE (
        senior_citizen::VARCHAR AS senior_citizen,
        [tenure > 6, tenure > 12, tenure > 24, tenure > 48]::VARCHAR AS tenure,
        floor(monthly_charges / 10)::HUGEINT::VARCHAR AS monthly_charges)
    FROM (SELECT *, true AS is_base FROM subscribers UNION SELECT *, false FROM next_extract)
),
counts AS (
    SELECT column_name, bin, count(*) FILTER (is_base) AS base,
        count(*) FILTER (NOT is_base) AS later
    FROM binned UNPIVOT INCLUDE NULLS (bin FOR column_name IN (COLUMNS(* EXCLUDE (is_base))))
    GROUP BY ALL
),
shares AS (
    SELECT *, (base + 0.5) / (sum(base) OVER w + 0.5 * count(*) OVER w) AS was,
        (later + 0.5) / (sum(later) OVER w + 0.5 * count(*) OVER w) AS now
    FROM counts WINDOW w AS (PARTITION BY column_name)
)
SELECT column_name, count(*) AS bin_count, count(*) FILTER (base = 0) AS new_bin_count,
    sum((now - was) * ln(now / was)) AS psi
FROM shares GROUP BY column_name
