WITH recent AS (
    SELECT product_id, quantity, date_key // 10000 * 12 + date_key // 100 % 100 AS month_number
    FROM priced_order_lines
    WHERE status = 'concluida'
    QUALIFY month_number > max(month_number) OVER () - 3
)
SELECT product_id, stock, coalesce(sum(quantity), 0)::BIGINT AS recent_units,
    greatest(recent_units / 3, 0) AS monthly_demand,
    greatest(stock, 0) / nullif(monthly_demand, 0) AS months_of_cover,
    greatest(recent_units - greatest(stock, 0), 0) AS shortfall,
    (shortfall * unit_cost)::DECIMAL(24, 2) AS purchase_cost
FROM warehouse_dim_products LEFT JOIN recent USING (product_id)
GROUP BY product_id, stock, unit_cost
