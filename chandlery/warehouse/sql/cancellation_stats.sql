SELECT coalesce(month, 'all') AS period, count(DISTINCT order_id) AS n_orders,
    count(DISTINCT order_id) FILTER (status = 'cancelada') AS n_cancelled,
    coalesce(sum(net) FILTER (status = 'cancelada'), 0)::DECIMAL(24, 2) AS cancelled_net,
    100 * n_cancelled / greatest(n_orders, 1) AS cancel_rate_pct,
    count(DISTINCT order_id) FILTER (status = 'devolvida') AS n_returned,
    coalesce(sum(net) FILTER (status = 'devolvida'), 0)::DECIMAL(24, 2) AS returned_net
FROM (
    SELECT *, printf('%04d-%02d', date_key // 10000, date_key // 100 % 100) AS month
    FROM priced_order_lines
)
GROUP BY ROLLUP (month)
