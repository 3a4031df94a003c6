SELECT * EXCLUDE (row_no)
FROM silver_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_no) = 1
