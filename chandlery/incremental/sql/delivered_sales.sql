-- The first line with a readable date of each delivered sale.
WITH dated AS (
    SELECT *, trim(sale_date, blanks) AS bare, CASE
        WHEN regexp_full_match(bare, '\d{4}-\d\d?-\d\d?') THEN try_strptime(bare, '%Y-%m-%d')
        WHEN regexp_full_match(bare, '\d\d?-\d\d?-\d{4}') THEN try_strptime(bare, '%d-%m-%Y')
    END::DATE AS day
    FROM white_space JOIN ingest_sales_csv ON true
)
SELECT id AS sale_id, day AS sale_date, id_client AS customer_id, id_product AS product_id,
    qtd AS quantity, try_cast(total::VARCHAR AS DECIMAL(14, 2)) AS net, file_id
FROM dated
WHERE day >= DATE '0001-01-01'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id, line_no) = 1
