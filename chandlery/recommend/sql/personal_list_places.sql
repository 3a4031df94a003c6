-- The places that personal lists must fill: ten, or as many as there are unbought products.
WITH training AS (
    SELECT customer_id, product_id
    FROM silver_sales
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
    QUALIFY sale_date <= max(sale_date) OVER () - 90
), customers AS (
    SELECT customer_id,
        (SELECT count(DISTINCT product_id) FROM training) - count(DISTINCT product_id) AS unbought
    FROM training
    GROUP BY customer_id
    HAVING count(DISTINCT product_id) >= 3
)
SELECT customer_id, unnest(range(1, least(unbought, 10) + 1))::INT AS rank FROM customers
