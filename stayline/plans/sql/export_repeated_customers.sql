WITH {{export_records}},
versions AS (
    SELECT customer_id, count(*) AS version_count
    FROM (SELECT DISTINCT * EXCLUDE (file_name, line_no, line_id) FROM loaded)
    GROUP BY customer_id
)
SELECT customer_id, count(*) AS line_count, count(DISTINCT file_name) AS file_count, version_count,
    count(*) FILTER (churn = 'Yes') NOT IN (0, count(*)) AS label_conflict,
    min(line_id) AS first_line_id
FROM loaded JOIN versions USING (customer_id)
GROUP BY customer_id, version_count
HAVING count(*) > 1
