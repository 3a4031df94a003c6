WITH scores AS (
    SELECT product_id, unnest(['receita', 'lucro', 'volume']) AS criterion,
        unnest([net, profit, quantity])::DECIMAL(24, 2) AS score
    FROM product_totals
)
SELECT criterion,
    (row_number() OVER (PARTITION BY criterion ORDER BY score DESC, product_id))::INT AS rank,
    product_id, product_name, category, score
FROM scores LEFT JOIN gold_dim_products USING (product_id)
QUALIFY rank <= 10
