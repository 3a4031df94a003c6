WITH errors AS (
    SELECT product_id, t, lag(last3) OVER earlier - actual AS average_error,
        regr_intercept(actual, t) OVER earlier + t * regr_slope(actual, t) OVER earlier - actual
            AS linear_error
    FROM product_months
    WINDOW earlier AS (PARTITION BY product_id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT product_id, count(*)::INT AS n_tests, avg(abs(average_error)) AS average_mae,
    avg(abs(linear_error)) AS linear_mae, avg(average_error) AS average_bias,
    avg(linear_error) AS linear_bias
FROM errors
WHERE t >= 3
GROUP BY product_id
