-- Every two products with a common buyer, in both directions.
SELECT a.product_id, b.product_id AS related_id, count(*) AS common_customers,
    sum(b.n_sales)::BIGINT AS times_bought
FROM purchases a JOIN purchases b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
GROUP BY 1, 2
