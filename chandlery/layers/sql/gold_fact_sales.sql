SELECT sale_id, sale_date, customer_id, product_id,
    if(state = 'SC', 'loja_fisica', 'ecommerce') AS channel,
    status, quantity, gross, discount_pct, 0::DECIMAL(14, 2) AS discount_value, gross AS net,
    try_cast(quantity * unit_cost_brl::DECIMAL(24, 2) AS DECIMAL(14, 2)) AS cost,
    try_cast(net - cost AS DECIMAL(14, 2)) AS profit,
    try_cast(round(((profit * 100)::HUGEINT * 100000
        // nullif((net * 100)::HUGEINT, 0))::DECIMAL(30, 0) * 0.001, 2)
        AS DECIMAL(14, 2)) AS margin_pct,
    year, month, quarter, weekday
FROM silver_sales
LEFT JOIN gold_dim_customers USING (customer_id)
LEFT JOIN silver_costs USING (product_id)
