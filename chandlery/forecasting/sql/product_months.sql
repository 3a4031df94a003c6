-- Each product's observed months with their position and the product's least-squares line.
WITH months AS (
    SELECT product_id, date_trunc('month', sale_date)::DATE AS first_day,
        coalesce(sum(gross), 0)::DECIMAL(24, 2) AS actual,
        row_number() OVER (PARTITION BY product_id ORDER BY first_day) - 1 AS t
    FROM silver_sales
    WHERE product_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, count(*) OVER product AS n,
    if(n = 1, 0, regr_slope(actual, t) OVER product) AS slope,
    if(n = 1, actual, regr_intercept(actual, t) OVER product) AS intercept,
    avg(actual) OVER (product ORDER BY t ROWS 2 PRECEDING) AS last3
FROM months
WINDOW product AS (PARTITION BY product_id)
