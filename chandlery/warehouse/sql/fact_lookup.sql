WITH facts AS (
    SELECT 'gold' AS fact, sale_id::VARCHAR AS order_id, sale_date,
        customer_id::VARCHAR AS customer_id, product_id::VARCHAR AS product_id,
        channel, status, quantity, net, profit
    FROM gold_fact_sales
    UNION ALL
    SELECT 'warehouse', order_id, make_date(date_key // 10000, date_key // 100 % 100, date_key % 100),
        customer_id, product_id, channel, status, quantity, net, profit
    FROM priced_order_lines
), keyed AS (
    SELECT unnest(['month', 'customer', 'product', 'order']) AS lookup,
        unnest([strftime(sale_date, '%Y-%m'), customer_id, product_id, order_id]) AS sought, *
    FROM facts
), counted AS (
    SELECT fact, lookup, sought, count(*) AS n FROM keyed WHERE sought IS NOT NULL GROUP BY ALL
), picks AS (
    SELECT fact, lookup, 'most' AS pick, first(sought ORDER BY n DESC, sought) AS sought
    FROM counted GROUP BY ALL
    UNION ALL
    SELECT fact, lookup, 'fewest', first(sought ORDER BY n, sought) FROM counted GROUP BY ALL
)
SELECT * EXCLUDE (sought) FROM picks JOIN keyed USING (fact, lookup, sought)
