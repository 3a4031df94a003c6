WITH scores AS (
    SELECT *, unnest(['receita', 'volume', 'frequencia']) AS criterion,
        unnest([net, quantity, n_sales])::DECIMAL(24, 2) AS score
    FROM product_totals
)
SELECT criterion,
    (row_number() OVER (PARTITION BY criterion ORDER BY score DESC, product_id))::INT AS rank,
    product_id, score, net, n_customers
FROM scores
QUALIFY rank <= 10
