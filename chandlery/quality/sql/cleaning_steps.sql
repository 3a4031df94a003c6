SELECT s.*, count(row_no) FILTER (step = 1 OR f.reason IS DISTINCT FROM 'unreadable_date')
        AS rows_before,
    rows_before - count(row_no) FILTER (f.reason = s.reason) AS rows_after
FROM (VALUES ('bronze_sales', 1, 'unreadable_date'), ('bronze_sales', 2, 'repeated_key'),
    ('bronze_products', 1, 'repeated_key'), ('bronze_customers', 1, 'repeated_key'),
    ('bronze_costs', 1, 'repeated_key')) s(table_name, step, reason)
LEFT JOIN bronze_row_fates f USING (table_name)
GROUP BY s.table_name, s.step, s.reason
