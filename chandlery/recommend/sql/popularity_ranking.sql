SELECT product_id, product_name, category, quantity, net, n_sales, n_customers,
    row_number() OVER (ORDER BY quantity DESC, product_id) AS rank,
    100 * quantity / (SELECT coalesce(nullif(sum(quantity), 0), 1) FROM silver_sales) AS share_pct
FROM product_totals JOIN silver_products USING (product_id)
