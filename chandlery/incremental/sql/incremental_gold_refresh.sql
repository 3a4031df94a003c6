SELECT sale_id, sale_date, customer_id, product_id, channel, net, cost, profit, margin_pct,
    state, category, unit_margin_pct
FROM refreshed_fact
LEFT JOIN refreshed_customers USING (customer_id)
LEFT JOIN refreshed_products USING (product_id)
