-- Every bronze row with the reason for which it is dropped, or null if it is kept.
WITH all_rows AS (
    SELECT 'bronze_sales' AS table_name, row_no, id AS record_id, day IS NOT NULL AS usable
    FROM bronze_sales LEFT JOIN readable_dates ON text = sale_date
    UNION ALL SELECT 'bronze_products', row_no, code, true FROM bronze_products
    UNION ALL SELECT 'bronze_customers', row_no, code, true FROM bronze_customers
    UNION ALL SELECT 'bronze_costs', row_no, product_id, true FROM bronze_costs
)
SELECT table_name, row_no, record_id,
    if(usable, min(row_no) OVER (PARTITION BY table_name, record_id, usable), NULL) AS kept_row_no,
    CASE WHEN NOT usable THEN 'unreadable_date' WHEN row_no <> kept_row_no THEN 'repeated_key' END
        AS reason
FROM all_rows
