WITH stocked AS (
    SELECT customer_id, product_id FROM purchases QUALIFY count(*) OVER (PARTITION BY customer_id) >= 30
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS common_resellers,
    100 * count(*) / (SELECT count(DISTINCT customer_id) FROM stocked) AS resellers_pct
FROM stocked AS a JOIN stocked AS b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
GROUP BY 1, 2
HAVING count(*) >= 2
