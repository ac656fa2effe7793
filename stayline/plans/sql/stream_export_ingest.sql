WITH {{export_records}}
SELECT * EXCLUDE (line_id) FROM loaded
QUALIFY line_id = max(line_id) OVER (PARTITION BY customer_id)
