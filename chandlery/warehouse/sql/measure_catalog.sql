WITH lines AS (
    SELECT *, unnest([year::VARCHAR, 'all']) AS period
    FROM warehouse_wide_view
    WHERE status = 'concluida'
    UNION ALL BY NAME SELECT 'all' AS period
), best AS (
    SELECT period, customer_id AS top_customer_id, customer_name AS top_customer_name
    FROM lines
    WHERE customer_id IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY period ORDER BY coalesce(sum(net), 0) DESC, customer_id) = 1
), figures AS (
    SELECT period, coalesce(sum(COLUMNS('^(gross|net|cost|profit)$')), 0)::DECIMAL(24, 2) AS '\0',
        coalesce(100 * sum(profit) / nullif(sum(net), 0), 0) AS margin_pct,
        coalesce(avg(net), 0) AS avg_ticket,
        count(DISTINCT order_id) AS n_orders, coalesce(sum(quantity), 0)::BIGINT AS quantity,
        count(DISTINCT customer_id) AS n_customers,
        coalesce(sum(net) / nullif(n_customers, 0), 0) AS net_per_customer,
        coalesce(n_orders / nullif(n_customers, 0), 0) AS orders_per_customer,
        coalesce(sum(net) FILTER (channel = 'loja_fisica'), 0)::DECIMAL(24, 2) AS store_net,
        coalesce(sum(net) FILTER (channel = 'ecommerce'), 0)::DECIMAL(24, 2) AS online_net,
        coalesce(sum(net) FILTER (channel = 'representante'), 0)::DECIMAL(24, 2) AS representative_net
    FROM lines
    GROUP BY period
)
SELECT * FROM figures LEFT JOIN best USING (period)
