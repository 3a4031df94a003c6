-- Every entry of every price history; `first_record` marks the record that counts for a product.
WITH records AS (
    SELECT *, row_no = min(row_no) OVER (PARTITION BY product_id) AS first_record FROM bronze_costs
), entries AS (
    SELECT product_id, first_record, unnest(historic_data) AS entry,
        generate_subscripts(historic_data, 1) AS place
    FROM records
)
SELECT product_id, first_record, place, coalesce(isfinite(entry.usd_price), false) AS priced,
    if(regexp_full_match(entry.start_date, '\d\d?/\d\d?/\d{4}') AND entry.start_date[-4:] <> '0000',
       try_strptime(entry.start_date, '%d/%m/%Y')::DATE, NULL) AS day,
    try_cast(entry.usd_price::VARCHAR AS DECIMAL(14, 2)) AS usd,
    try_cast(round(usd * 5.10, 2) AS DECIMAL(14, 2)) AS brl
FROM entries
