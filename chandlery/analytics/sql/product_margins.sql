SELECT product_id, product_name, category, net, profit, quantity, n_sales,
    round(((profit * 100)::HUGEINT * 100000 // nullif((net * 100)::HUGEINT, 0))::DECIMAL(30, 0)
        * 0.001, 2)::DECIMAL(24, 2) AS margin_pct,
    row_number() OVER (ORDER BY net DESC, product_id) AS revenue_rank,
    row_number() OVER (ORDER BY margin_pct NULLS LAST, product_id) AS margin_rank
FROM product_totals JOIN gold_dim_products USING (product_id)
