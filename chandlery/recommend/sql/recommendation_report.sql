SELECT 'popular' AS section, (row_number() OVER (ORDER BY net DESC, product_id))::INT AS rank,
    product_id AS product_a, NULL::BIGINT AS product_b, n_customers, net, NULL::DOUBLE AS support_pct
FROM product_totals
QUALIFY rank <= 10
UNION ALL
SELECT 'pair', (row_number() OVER (ORDER BY common_customers DESC, product_a, product_b))::INT AS rank,
    product_a, product_b, common_customers, NULL, support_pct
FROM basket_pairs
QUALIFY rank <= 10
