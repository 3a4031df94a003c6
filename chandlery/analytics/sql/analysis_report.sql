WITH members AS (
    SELECT *, unnest(['summary', 'month', 'channel', 'weekday', 'product', 'customer', 'loss']) AS section,
        unnest(['all', year_month, channel, weekday_name, product_id::VARCHAR, customer_id::VARCHAR,
            product_id::VARCHAR]) AS label
    FROM dashboard_frame
    UNION ALL BY NAME SELECT 'summary' AS section, 'all' AS label
), summed AS (
    SELECT section, label, min(isodow(sale_date)) AS day_number, count(sale_id) AS n_sales,
        coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(net), 0)::DECIMAL(24, 2) AS net,
        coalesce(sum(profit), 0)::DECIMAL(24, 2) AS profit, avg(net) AS avg_ticket
    FROM members
    WHERE label IS NOT NULL
    GROUP BY section, label
    QUALIFY section <> 'month' OR row_number() OVER (PARTITION BY section ORDER BY label DESC) <= 5
)
SELECT section, row_number() OVER (PARTITION BY section ORDER BY
        CASE WHEN section IN ('product', 'customer') THEN -net WHEN section = 'loss' THEN profit
            WHEN section = 'weekday' THEN day_number END,
        try_cast(label AS BIGINT), label) AS position,
    label, n_sales, quantity, net, profit, avg_ticket, 100 * profit / nullif(net, 0) AS margin_pct
FROM summed
WHERE section <> 'loss' OR profit < 0
QUALIFY section NOT IN ('product', 'customer') OR position <= 5
