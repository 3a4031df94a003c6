WITH compared AS (
    SELECT 'gold_fact_sales' AS table_name, new.sale_id AS record_id, old.sale_id IS NULL AS is_new,
        to_json(old) AS before, to_json(new) AS after,
        coalesce(new.profit, 0)::DECIMAL(23, 2) - coalesce(old.profit, 0) AS profit_change
    FROM refreshed_fact AS new LEFT JOIN gold_fact_sales AS old ON old.sale_id = new.sale_id
    UNION ALL
    SELECT 'gold_dim_customers', new.customer_id, old.customer_id IS NULL,
        to_json(old), to_json(new), NULL
    FROM refreshed_customers AS new
    LEFT JOIN gold_dim_customers AS old ON old.customer_id = new.customer_id
    UNION ALL
    SELECT 'gold_dim_products', new.product_id, old.product_id IS NULL,
        to_json(old), to_json(new), NULL
    FROM refreshed_products AS new
    LEFT JOIN gold_dim_products AS old ON old.product_id = new.product_id
)
SELECT table_name, record_id, if(is_new, 'inserted', 'updated') AS change,
    if(is_new, NULL, array_to_string(
        [name FOR name IN json_keys(after) IF (before ->> name) IS DISTINCT FROM (after ->> name)],
        ',')) AS changed_columns,
    profit_change::DECIMAL(24, 2) AS profit_change
FROM compared
WHERE is_new OR changed_columns <> ''
