SELECT category, count(DISTINCT product_id) AS n_products,
    coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(net), 0)::DECIMAL(24, 2) AS net,
    coalesce(sum(profit), 0)::DECIMAL(24, 2) AS profit,
    100 * coalesce(sum(profit), 0) / nullif(sum(net), 0) AS margin_pct,
    avg(margin_pct) AS avg_margin_pct,
    100 * coalesce(sum(net), 0) / nullif(sum(sum(net)) OVER (), 0) AS share_pct
FROM gold_fact_sales JOIN gold_dim_products USING (product_id)
GROUP BY category
