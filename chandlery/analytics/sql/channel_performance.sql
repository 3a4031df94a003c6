SELECT channel, coalesce(sum(net), 0)::DECIMAL(24, 2) AS net,
    coalesce(sum(profit), 0)::DECIMAL(24, 2) AS profit, count(*) AS n_sales,
    count(DISTINCT customer_id) AS n_customers, avg(net) AS avg_ticket,
    100 * coalesce(sum(profit), 0) / nullif(sum(net), 0) AS margin_pct,
    100 * coalesce(sum(net), 0) / nullif(sum(sum(net)) OVER (), 0) AS share_pct,
    n_sales / nullif(n_customers, 0) AS sales_per_customer
FROM gold_fact_sales
GROUP BY channel
