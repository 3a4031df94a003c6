WITH months AS (
    SELECT state, category, date_trunc('month', sale_date)::DATE AS first_day,
        coalesce(sum(gross), 0)::DOUBLE AS actual,
        row_number() OVER (PARTITION BY state, category ORDER BY first_day) - 1 AS t
    FROM silver_sales
    JOIN gold_dim_customers USING (customer_id)
    JOIN silver_products USING (product_id)
    GROUP BY 1, 2, 3
), lines AS (
    SELECT *, if(count(*) OVER pair = 1, 0, regr_slope(actual, t) OVER pair) AS slope,
        avg(actual) OVER pair - slope * avg(t) OVER pair AS intercept
    FROM months
    WINDOW pair AS (PARTITION BY state, category)
), fits AS (
    SELECT state, category, slope, intercept, max(t) AS last_t, max(first_day) AS last_month,
        stddev_pop(actual - intercept - slope * t) AS spread, unnest([1, 2, 3, 4, 5, 6]) AS step
    FROM lines
    GROUP BY 1, 2, 3, 4
)
SELECT state, category, (last_month + to_months(step))::DATE AS month,
    intercept + slope * (last_t + step) AS forecast,
    greatest(forecast - 1.5 * spread, 0) AS lower_bound, forecast + 1.5 * spread AS upper_bound
FROM fits
