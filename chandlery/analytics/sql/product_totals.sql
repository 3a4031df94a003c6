-- The sums of each product id that has sales.
SELECT product_id, coalesce(sum(net), 0)::DECIMAL(24, 2) AS net,
    coalesce(sum(profit), 0)::DECIMAL(24, 2) AS profit, coalesce(sum(quantity), 0)::BIGINT AS quantity,
    count(*) AS n_sales, count(DISTINCT customer_id) AS n_customers, avg(margin_pct) AS avg_margin_pct
FROM gold_fact_sales
WHERE product_id IS NOT NULL
GROUP BY product_id
