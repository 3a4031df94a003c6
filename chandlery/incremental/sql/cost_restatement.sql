SELECT sale_id, product_id, net, old_cost, old_profit,
    try_cast(quantity * brl::DECIMAL(24, 2) AS DECIMAL(14, 2)) AS cost,
    try_cast(net - cost AS DECIMAL(14, 2)) AS profit,
    try_cast(round(((profit * 100)::HUGEINT * 100000
        // nullif((net * 100)::HUGEINT, 0))::DECIMAL(30, 0) * 0.001, 2)
        AS DECIMAL(14, 2)) AS margin_pct
FROM (
    SELECT sale_id, product_id, quantity, net, cost AS old_cost, profit AS old_profit
    FROM gold_fact_sales
)
JOIN delivered_costs USING (product_id)
WHERE cost IS DISTINCT FROM old_cost
