WITH customers AS (
    SELECT code AS customer_id, row_no AS customer_row_no, location AS raw_location
    FROM bronze_customers
    QUALIFY row_no = min(row_no) OVER (PARTITION BY code)
), products AS (
    SELECT code AS product_id, min(row_no) AS product_row_no FROM bronze_products GROUP BY code
), records AS (
    SELECT product_id, row_no AS cost_row_no, historic_data
    FROM bronze_costs
    QUALIFY row_no = min(row_no) OVER (PARTITION BY product_id)
), winners AS (
    SELECT product_id, place FROM price_entries
    WHERE first_record AND priced
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY day DESC NULLS LAST, place DESC) = 1
)
SELECT sale_id, channel, net, cost,
    kept.row_no AS sale_row_no, kept.sale_date AS raw_date, kept.total AS raw_total,
    customer_row_no, raw_location, product_row_no, cost_row_no,
    place::INT AS cost_entry_no, historic_data[place].usd_price AS raw_usd_price
FROM gold_fact_sales
JOIN kept_sales AS kept ON kept.id = sale_id
LEFT JOIN customers USING (customer_id)
LEFT JOIN products USING (product_id)
LEFT JOIN records USING (product_id)
LEFT JOIN winners USING (product_id)
