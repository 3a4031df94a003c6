WITH bought AS (
    SELECT customer_id, product_id, bool_or(file_id IS NULL) AS before
    FROM incremental_sales_load
    GROUP BY customer_id, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b,
    count(*) FILTER (a.before AND b.before) AS customers_before, count(*) AS customers_after
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
GROUP BY 1, 2
HAVING customers_after >= 2 AND customers_after > customers_before
