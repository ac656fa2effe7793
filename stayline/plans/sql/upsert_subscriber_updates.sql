WITH {{updated_customers}}
FROM customers
