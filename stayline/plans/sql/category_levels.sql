WITH {{levels}}
SELECT column_name, level_value, level_no,
    if(level_no > 0, column_name || '_' || level_value, NULL) AS indicator_name, customer_count
FROM levels
