WITH latest AS (
    SELECT * FROM price_entries
    WHERE first_record AND priced
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY day DESC NULLS LAST, place DESC) = 1
)
SELECT product_id, usd AS unit_cost_usd, brl AS unit_cost_brl
FROM (SELECT DISTINCT product_id FROM bronze_costs) LEFT JOIN latest USING (product_id)
