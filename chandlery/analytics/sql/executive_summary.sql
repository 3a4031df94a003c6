SELECT coalesce(sum(gross), 0)::DECIMAL(24, 2) AS gross, coalesce(sum(net), 0)::DECIMAL(24, 2) AS net,
    coalesce(sum(profit), 0)::DECIMAL(24, 2) AS profit, avg(margin_pct) AS avg_margin_pct,
    count(*) AS n_sales, coalesce(sum(quantity), 0)::BIGINT AS quantity, avg(net) AS ticket_per_sale,
    coalesce(sum(net) FILTER (customer_id IS NOT NULL), 0) / nullif(count(DISTINCT customer_id), 0)
        AS ticket_per_customer
FROM gold_fact_sales
