SELECT coalesce(nullif(concat_ws('+',
        if(grouping(year) = 0, 'year', NULL), if(grouping(month) = 0, 'month', NULL),
        if(grouping(channel) = 0, 'channel', NULL), if(grouping(category) = 0, 'category', NULL)),
        ''), 'all') AS level,
    year, month, channel, category,
    coalesce(sum(net), 0)::DECIMAL(24, 2) AS net, coalesce(sum(profit), 0)::DECIMAL(24, 2) AS profit,
    coalesce(sum(quantity), 0)::BIGINT AS quantity,
    count(DISTINCT order_id) AS n_orders, count(DISTINCT customer_id) AS n_customers,
    coalesce(100 * sum(profit) / nullif(sum(net), 0), 0) AS margin_pct,
    coalesce(avg(net), 0) AS avg_ticket
FROM warehouse_wide_view
WHERE status = 'concluida'
GROUP BY CUBE (year, month, channel, category)
