-- The exact columns of the churn scores: what was known at the cutoff, and what happened.
SELECT customer_id, count(*) FILTER (sale_date <= cutoff) AS n_sales,
    (cutoff - max(sale_date) FILTER (sale_date <= cutoff))::INT AS idle_days,
    max(sale_date) <= cutoff AS churned
FROM (SELECT *, max(sale_date) OVER () - 90 AS cutoff FROM silver_sales)
WHERE customer_id IS NOT NULL
GROUP BY customer_id, cutoff
HAVING n_sales > 0
