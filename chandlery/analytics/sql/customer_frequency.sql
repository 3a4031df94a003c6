SELECT customer_id, count(*) AS n_sales, min(sale_date) AS first_date, max(sale_date) AS last_date,
    (last_date - first_date)::INT AS active_days,
    30 * n_sales / nullif(active_days, 0) AS sales_per_30_days, n_sales = 1 AS one_time,
    (max(latest) - last_date)::INT AS idle_days, idle_days > 90 AS inactive
FROM (SELECT *, max(sale_date) OVER () AS latest FROM silver_sales)
JOIN gold_dim_customers USING (customer_id)
GROUP BY customer_id
