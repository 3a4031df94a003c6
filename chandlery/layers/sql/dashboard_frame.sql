SELECT sale_id, sale_date, year, month, strftime(sale_date, '%Y-%m') AS year_month,
    ['Jan', 'Fev', 'Mar', 'Abr', 'Mai', 'Jun', 'Jul', 'Ago', 'Set', 'Out', 'Nov', 'Dez'][month]
        AS month_name,
    ['Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado', 'Domingo'][isodow(sale_date)]
        AS weekday_name,
    customer_id, product_id, channel, status, quantity, net, profit,
    full_name, email_valid, city, state, product_name, category, list_price, unit_margin_pct
FROM gold_fact_sales
LEFT JOIN gold_dim_customers USING (customer_id)
LEFT JOIN gold_dim_products USING (product_id)
