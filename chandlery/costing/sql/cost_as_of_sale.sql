WITH prices AS (
    SELECT product_id, day, brl FROM price_entries
    WHERE first_record AND priced AND day IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY product_id, day)
)
SELECT sale_id, s.product_id, sale_date, day AS price_date, brl AS unit_cost_brl,
    try_cast(quantity * brl::DECIMAL(24, 2) AS DECIMAL(14, 2)) AS cost,
    try_cast(gross - cost AS DECIMAL(14, 2)) AS profit,
    try_cast(quantity * latest.unit_cost_brl::DECIMAL(24, 2) - cost AS DECIMAL(14, 2)) AS profit_shift
FROM silver_sales s
ASOF LEFT JOIN prices p ON p.product_id = s.product_id AND sale_date >= day
LEFT JOIN silver_costs latest ON latest.product_id = s.product_id
