WITH bought AS (
    SELECT DISTINCT customer_id, product_id, segment, state
    FROM priced_order_lines
    JOIN warehouse_dim_customers USING (customer_id)
    SEMI JOIN warehouse_dim_products USING (product_id)
    WHERE status = 'concluida'
), candidates AS (
    SELECT own.customer_id, product_id,
        count(*) FILTER (own.segment IS NOT DISTINCT FROM bought.segment
            AND own.state IS NOT DISTINCT FROM bought.state) AS profile_buyers,
        count(*) FILTER (own.segment IS NOT DISTINCT FROM bought.segment) AS segment_buyers,
        count(*) AS all_buyers
    FROM warehouse_dim_customers own, bought
    GROUP BY 1, 2
    HAVING NOT bool_or(own.customer_id = bought.customer_id)
)
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id
        ORDER BY profile_buyers DESC, segment_buyers DESC, all_buyers DESC, product_id))::INT AS rank,
    product_id, profile_buyers, segment_buyers, all_buyers
FROM candidates
QUALIFY rank <= 10
