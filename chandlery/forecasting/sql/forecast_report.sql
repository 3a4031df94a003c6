WITH months AS (
    SELECT date_trunc('month', sale_date)::DATE AS first_day, coalesce(sum(gross), 0)::DOUBLE AS actual,
        row_number() OVER (ORDER BY first_day) - 1 AS t
    FROM silver_sales
    GROUP BY 1
), lines AS (
    SELECT *, count(*) OVER () AS n, if(n = 1, 0, regr_slope(actual, t) OVER ()) AS slope,
        avg(actual) OVER () - slope * avg(t) OVER () AS intercept
    FROM months
), fit AS (
    SELECT n, slope, intercept, max(first_day) AS last_month, avg(actual) FILTER (t >= n - 3) AS last3,
        avg(abs(actual - intercept - slope * t)) AS mae,
        if(min(actual) = max(actual), 1, regr_r2(actual, t)) AS r2, unnest([1, 2, 3, 4, 5, 6]) AS step
    FROM lines
    GROUP BY 1, 2, 3
)
SELECT 'linear' AS model, (last_month + to_months(step))::DATE AS month,
    intercept + slope * (n - 1 + step) AS forecast, slope, mae, r2
FROM fit
UNION ALL
SELECT 'moving_average', (last_month + to_months(step))::DATE, last3, NULL, NULL, NULL
FROM fit
WHERE step <= 3
