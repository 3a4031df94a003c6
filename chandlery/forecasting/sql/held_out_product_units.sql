WITH sold AS (
    SELECT product_id, date_trunc('month', sale_date)::DATE AS sold_in, greatest(quantity, 0) AS units,
        (max(sold_in) OVER () - INTERVAL 2 MONTH)::DATE AS first_test
    FROM silver_sales WHERE product_id IS NOT NULL
)
SELECT product_id, (first_test + to_months(step::INT))::DATE AS month,
    sum(if(sold_in = first_test + to_months(step::INT), units, 0))::BIGINT AS actual,
    sum(if(sold_in < first_test AND sold_in >= first_test - INTERVAL 3 MONTH, units, 0)) / 3 AS baseline
FROM sold, range(3) AS steps(step)
GROUP BY product_id, first_test, step
HAVING min(sold_in) < first_test
