WITH candidates AS (
    SELECT customer_id, related_id AS product_id, sum(common_customers)::BIGINT AS score
    FROM purchases JOIN related_products USING (product_id)
    GROUP BY 1, 2
)
SELECT customer_id,
    (row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id))::INT AS rank,
    product_id, score, idle_days, email_valid
FROM candidates
ANTI JOIN purchases USING (customer_id, product_id)
JOIN customer_frequency USING (customer_id)
JOIN gold_dim_customers USING (customer_id)
WHERE inactive
QUALIFY rank <= 5
