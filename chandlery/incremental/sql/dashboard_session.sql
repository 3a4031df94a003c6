WITH frames AS (
    SELECT 0 AS earlier, sale.*, category, customer.customer_id AS known_customer
    FROM gold_fact_sales AS sale
    JOIN gold_dim_products USING (product_id)
    LEFT JOIN gold_dim_customers AS customer ON customer.customer_id = sale.customer_id
    UNION ALL
    SELECT 3, sale.*, category, customer.customer_id
    FROM refreshed_fact AS sale
    JOIN refreshed_products USING (product_id)
    LEFT JOIN refreshed_customers AS customer ON customer.customer_id = sale.customer_id
), passing AS (
    SELECT earlier + 1 AS request, * FROM frames
    UNION ALL
    SELECT earlier + 2, * FROM frames WHERE year = 2024
    UNION ALL
    SELECT earlier + 3, * FROM frames
    WHERE year = 2024 AND channel = 'ecommerce' AND category = 'Propulsão'
), members AS (
    SELECT request, sale_id, net, profit,
        unnest(['total', 'month', 'channel', 'category', 'top_product', 'top_customer']) AS section,
        unnest(['all', strftime(sale_date, '%Y-%m'), channel, category,
                product_id::VARCHAR, known_customer::VARCHAR]) AS label
    FROM passing
    UNION ALL
    SELECT number, NULL, NULL, NULL, 'total', 'all' FROM range(1, 7) AS requests(number)
), summed AS (
    SELECT request::INT AS request, section, label, count(sale_id) AS n_sales,
        coalesce(sum(net), 0)::DECIMAL(24, 2) AS net,
        coalesce(sum(profit), 0)::DECIMAL(24, 2) AS profit,
        coalesce(100 * sum(profit)::DOUBLE / nullif(sum(net), 0), 0) AS margin_pct,
        coalesce(avg(net), 0) AS avg_ticket
    FROM members
    WHERE label IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM summed
QUALIFY section NOT LIKE 'top%' OR row_number() OVER (
    PARTITION BY request, section ORDER BY net DESC, try_cast(label AS BIGINT)) <= 10
