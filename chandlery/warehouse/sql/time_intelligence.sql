WITH months AS (
    SELECT product_id, make_date(date_key // 10000, date_key // 100 % 100, 1) AS month,
        coalesce(sum(net), 0)::DECIMAL(24, 2) AS net
    FROM priced_order_lines
    WHERE status = 'concluida' AND product_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT m.product_id, m.month, m.net,
    (sum(m.net) OVER (PARTITION BY m.product_id, year(m.month) ORDER BY m.month))::DECIMAL(24, 2)
        AS ytd_net,
    p.net AS prev_month_net, (m.net - coalesce(p.net, 0))::DECIMAL(24, 2) AS mom_change,
    100 * (m.net - p.net) / nullif(p.net, 0) AS mom_pct,
    y.net AS prev_year_net, 100 * (m.net - y.net) / nullif(y.net, 0) AS yoy_pct
FROM months m
LEFT JOIN months p ON p.product_id = m.product_id AND p.month + INTERVAL 1 MONTH = m.month
LEFT JOIN months y ON y.product_id = m.product_id AND y.month + INTERVAL 1 YEAR = m.month
