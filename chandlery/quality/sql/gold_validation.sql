SELECT count(*) AS n_sales, n_sales - count(sale_id) AS null_sale_ids,
    n_sales - count(customer_id) AS null_customer_ids, n_sales - count(product_id) AS null_product_ids,
    n_sales - count(net) AS null_net, n_sales - count(profit) AS null_profit,
    null_sale_ids + null_customer_ids + null_product_ids + null_net + null_profit = 0 AS passed,
    count(DISTINCT customer_id) AS n_customers, count(DISTINCT product_id) AS n_products,
    min(sale_date) AS first_date, max(sale_date) AS last_date,
    coalesce(sum(net), 0)::DECIMAL(24, 2) AS net, coalesce(sum(profit), 0)::DECIMAL(24, 2) AS profit,
    avg(margin_pct) AS avg_margin_pct, count(*) FILTER (margin_pct < 0) AS negative_sales,
    100 * negative_sales / nullif(n_sales, 0) AS negative_pct,
    coalesce(sum(net) FILTER (margin_pct < 0), 0)::DECIMAL(24, 2) AS negative_net,
    coalesce(sum(profit) FILTER (margin_pct < 0), 0)::DECIMAL(24, 2) AS negative_profit
FROM gold_fact_sales
