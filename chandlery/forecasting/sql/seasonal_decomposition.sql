WITH sold AS (
    SELECT category, date_trunc('month', sale_date)::DATE AS first_day, sum(gross) AS amount
    FROM silver_sales JOIN silver_products USING (product_id)
    GROUP BY 1, 2
), months AS (
    SELECT category,
        unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH))::DATE AS first_day
    FROM sold
    GROUP BY category
), trends AS (
    SELECT category, first_day, coalesce(amount, 0)::DECIMAL(24, 2) AS actual,
        (sum(actual) OVER (in_time ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
            + (lag(actual, 6) OVER in_time + lead(actual, 6) OVER in_time) / 2) / 12 AS trend
    FROM months LEFT JOIN sold USING (category, first_day)
    WINDOW in_time AS (PARTITION BY category ORDER BY first_day)
), effects AS (
    SELECT category, month(first_day) AS number, avg(actual - trend) AS effect,
        if(sum(count(*)) OVER (PARTITION BY category) >= 24,
           effect - avg(effect) OVER (PARTITION BY category), NULL) AS seasonal
    FROM trends
    GROUP BY 1, 2
)
SELECT t.category, first_day AS month, actual, trend, seasonal, actual - trend - seasonal AS remainder
FROM trends t JOIN effects e ON e.category = t.category AND number = month(first_day)
