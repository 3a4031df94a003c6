SELECT *, if(kept, 0, (SELECT count(*) FROM bronze_sales WHERE id_product = code)) AS extra_sales_rows
FROM (
    SELECT row_no, code, name, actual_category, count(*) OVER (PARTITION BY code) AS n_copies,
        row_no = min(row_no) OVER (PARTITION BY code) AS kept
    FROM bronze_products
)
WHERE n_copies > 1
