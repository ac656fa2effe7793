WITH records AS (
    SELECT *, if(o_orderdate < DATE '2000-09-15', 'Yes', 'No') AS churn,
        if(isfinite(o_totalprice), o_totalprice, NULL) AS monthly_charges
    FROM customer JOIN orders ON o_custkey = c_custkey
    WHERE o_orderdate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY c_custkey ORDER BY o_orderdate DESC, o_orderkey DESC) = 1
),
segmented AS (
    SELECT *, unnest(['Market Segment', 'Order Status', 'Order Priority']) AS segment_type,
        unnest([c_mktsegment, o_orderstatus, o_orderpriority]) AS segment_value
    FROM records
)
SELECT * RENAME (avg_monthly_charges AS avg_charge)
FROM (SELECT segment_type, segment_value, {{churn_measures}} FROM segmented GROUP BY ALL)
