SELECT 'warehouse_fact_lines' AS object_name, count(*) AS n_rows,
    coalesce(sum(net), 0)::DECIMAL(24, 2) AS net
FROM priced_order_lines
UNION ALL SELECT 'warehouse_wide_view', count(*), coalesce(sum(net), 0)::DECIMAL(24, 2)
FROM warehouse_wide_view
UNION ALL SELECT 'warehouse_dim_date', count(*), NULL FROM warehouse_dim_date
UNION ALL SELECT 'warehouse_dim_channel', count(*), NULL FROM warehouse_dim_channel
UNION ALL SELECT 'warehouse_dim_customers', count(*), NULL FROM warehouse_dim_customers
UNION ALL SELECT 'warehouse_dim_products', count(*), NULL FROM warehouse_dim_products
UNION ALL SELECT 'quarantine', count(*) - (SELECT count(*) FROM priced_order_lines), NULL
FROM (SELECT DISTINCT * FROM erp_order_lines)
