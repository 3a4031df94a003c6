-- The last usable cost that was delivered for each product.
WITH records AS (
    SELECT file_id, position, product_id, usd_price,
        try_cast(round(try_cast(usd_price::VARCHAR AS DECIMAL(14, 2)) * 5.10, 2) AS DECIMAL(14, 2)) AS brl,
        if(regexp_full_match(start_date, '\d\d?/\d\d?/\d{4}') AND start_date[-4:] <> '0000',
           try_strptime(start_date, '%d/%m/%Y'), NULL) AS day
    FROM ingest_costs_json
    WHERE isfinite(usd_price)
    QUALIFY row_number() OVER (PARTITION BY file_id, position
        ORDER BY day DESC NULLS LAST, entry_no DESC) = 1
)
SELECT product_id, usd_price, brl FROM records
WHERE brl IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY file_id DESC, position DESC) = 1
