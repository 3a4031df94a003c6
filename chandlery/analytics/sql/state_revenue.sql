WITH states AS (
    SELECT state, coalesce(sum(gross), 0)::DECIMAL(24, 2) AS net, count(*) AS n_sales,
        count(DISTINCT customer_id) AS n_customers
    FROM silver_sales JOIN gold_dim_customers USING (customer_id)
    GROUP BY state
)
SELECT *, 100 * net / nullif(sum(net) OVER (), 0) AS share_pct,
    (row_number() OVER (ORDER BY net DESC, state))::INT AS rank, rank <= 8 AS top_eight
FROM states
