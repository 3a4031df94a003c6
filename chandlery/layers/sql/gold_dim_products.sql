SELECT product_id, product_name, category, list_price, unit_cost_brl,
    try_cast(round((((list_price - unit_cost_brl) * 100)::HUGEINT * 100000
        // nullif((list_price * 100)::HUGEINT, 0))::DECIMAL(30, 0) * 0.001, 2)
        AS DECIMAL(14, 2)) AS unit_margin_pct
FROM silver_products LEFT JOIN silver_costs USING (product_id)
