WITH {{outcomes}}
SELECT margin_pct, floor_pct, count(customer_id) AS customer_count,
    count(*) FILTER (risk_score < floor_pct / 100) AS floored_count,
    coalesce(sum(monthly_charges * (margin_pct / 100) / greatest(risk_score, floor_pct / 100)), 0)
        AS total_cltv,
    total_cltv / nullif(customer_count, 0) AS avg_cltv
FROM (SELECT margin_pct, unnest([1, 2, 5]) AS floor_pct FROM unnest([50, 60, 70]) m(margin_pct))
LEFT JOIN outcomes ON monthly_charges IS NOT NULL
GROUP BY margin_pct, floor_pct
