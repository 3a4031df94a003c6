-- The catalogue with the delivered records in front of it, the last one first.
SELECT * FROM bronze_products
UNION ALL BY NAME
SELECT -(1::HUGEINT << 64) - row_number() OVER (ORDER BY file_id, line_no) AS row_no,
    * EXCLUDE (file_id, line_no)
FROM ingest_products_csv
