WITH buyers AS (
    SELECT customer_id, full_name, city, state, coalesce(sum(net), 0)::DECIMAL(24, 2) AS net,
        coalesce(sum(profit), 0)::DECIMAL(24, 2) AS profit, count(*) AS n_sales,
        coalesce(sum(quantity), 0)::BIGINT AS quantity, avg(net) AS avg_ticket
    FROM gold_fact_sales JOIN gold_dim_customers USING (customer_id)
    GROUP BY 1, 2, 3, 4
)
SELECT *, 100 * profit / nullif(net, 0) AS margin_pct, row_number() OVER by_value AS rank,
    100 * net / nullif(sum(net) OVER (), 0) AS share_pct,
    100 * sum(net) OVER by_value / nullif(sum(net) OVER (), 0) AS cumulative_pct
FROM buyers
WINDOW by_value AS (ORDER BY net DESC, customer_id)
