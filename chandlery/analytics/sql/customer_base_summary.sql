SELECT count(*) AS n_customers, 100 * sum(net) FILTER (rank <= 5) / nullif(sum(net), 0) AS top5_pct,
    100 * sum(net) FILTER (rank <= 10) / nullif(sum(net), 0) AS top10_pct,
    count(*) FILTER (one_time) AS n_one_time, 100 * n_one_time / nullif(n_customers, 0) AS one_time_pct,
    count(*) FILTER (inactive) AS n_inactive, avg(n_sales) AS mean_sales,
    median(n_sales) AS median_sales, median(active_days) AS median_active_days,
    median(sales_per_30_days) AS median_sales_per_30_days
FROM customer_frequency JOIN customer_value_pareto USING (customer_id, n_sales)
