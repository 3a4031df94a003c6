-- Each customer and product that share a sale.
SELECT customer_id, product_id, count(*) AS n_sales, coalesce(sum(quantity), 0) AS units
FROM silver_sales
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY customer_id, product_id
