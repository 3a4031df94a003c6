SELECT pair.product_id AS product_a, related_id AS product_b, a.product_name AS name_a,
    b.product_name AS name_b, common_customers,
    100 * common_customers / (SELECT count(DISTINCT customer_id) FROM silver_sales) AS support_pct
FROM co_purchases pair
LEFT JOIN silver_products a ON a.product_id = pair.product_id
LEFT JOIN silver_products b ON b.product_id = related_id
WHERE pair.product_id < related_id AND common_customers >= 2
