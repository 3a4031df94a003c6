WITH leaders AS (
    SELECT product_id, rank,
        (SELECT list(customer_id) FROM purchases p WHERE p.product_id = top.product_id AND units > 0)
            AS owners
    FROM popular_products top
    WHERE criterion = 'frequencia'
)
SELECT a.product_id AS product_a, b.product_id AS product_b, a.rank AS rank_a, b.rank AS rank_b,
    if(a.rank = b.rank, 0, coalesce(len(list_intersect(a.owners, b.owners)), 0)) AS common_customers
FROM leaders a, leaders b
