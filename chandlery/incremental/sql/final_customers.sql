-- The register with the delivered records in front of it, the last one first.
SELECT * FROM bronze_customers
UNION ALL BY NAME
SELECT -(1::HUGEINT << 64) - row_number() OVER (ORDER BY file_id, position) AS row_no,
    * EXCLUDE (file_id, position)
FROM ingest_customers_json
