-- The sales feed with the delivered lines behind it, where the first copy of a sale still counts.
SELECT * EXCLUDE (received_at) FROM bronze_sales
UNION ALL BY NAME
SELECT (1::HUGEINT << 64) + row_number() OVER (ORDER BY file_id, line_no) AS row_no,
    * EXCLUDE (file_id, line_no)
FROM ingest_sales_csv
