-- The bronze row that stands for each sale.
SELECT b.*, d.day
FROM bronze_sales b JOIN readable_dates d ON d.text = b.sale_date
QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no) = 1
