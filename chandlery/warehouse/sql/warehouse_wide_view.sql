SELECT order_id, calendar_date AS order_date, year, quarter, month, month_name, weekday_name,
    high_season, customer_id, full_name AS customer_name, city, state, segment, product_id,
    product_name, category, subcategory, channel, status, quantity, unit_price, discount_pct,
    gross, net, cost, profit, margin_pct
FROM priced_order_lines
JOIN warehouse_dim_date USING (date_key)
LEFT JOIN warehouse_dim_customers USING (customer_id)
LEFT JOIN warehouse_dim_products USING (product_id)
