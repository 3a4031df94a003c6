SELECT product_id, product_name, category, net, profit, quantity,
    100 * profit / nullif(net, 0) AS margin_pct, avg_margin_pct,
    row_number() OVER (ORDER BY profit, product_id) AS rank,
    (sum(profit) OVER ())::DECIMAL(24, 2) AS total_loss
FROM product_totals LEFT JOIN gold_dim_products USING (product_id)
WHERE profit < 0
