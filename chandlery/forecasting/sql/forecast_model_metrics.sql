SELECT product_id, n::INT AS n_months, avg(actual) AS mean, arg_max(last3, t) AS last3_mean,
    stddev_samp(actual) AS std, 100 * std / nullif(mean, 0) AS cv_pct, slope, intercept,
    avg(abs(actual - intercept - slope * t)) AS mae,
    sqrt(avg((actual - intercept - slope * t) ** 2)) AS rmse,
    if(min(actual) = max(actual), 1, 1 - rmse ** 2 / var_pop(actual)) AS r2,
    if(2 * sum(actual * t::INT) > sum(actual) * (n - 1)::INT, 'crescimento', 'queda') AS direction
FROM product_months
GROUP BY product_id, n, slope, intercept
