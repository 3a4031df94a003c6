WITH members AS (
    SELECT *, unnest([
        ['total', 'all'], ['month', strftime(order_date, '%Y-%m')], ['year', year::VARCHAR],
        ['best_products', product_id], ['losing_products', product_id], ['category', category],
        ['mix', channel, category], ['best_customers', customer_id], ['state', state],
        ['segment', segment], ['weekday', weekday_name],
        ['season', if(high_season, 'Alta Temporada', 'Baixa Temporada')], ['channel', channel]
    ]) AS cell
    FROM warehouse_wide_view
    WHERE status = 'concluida'
    UNION ALL BY NAME SELECT ['total', 'all'] AS cell
), summed AS (
    SELECT cell[1] AS report, cell[2] AS label, cell[3] AS label2,
        count(DISTINCT order_id) AS n_orders, count(DISTINCT customer_id) AS n_customers,
        count(DISTINCT product_id) AS n_products, sum(quantity)::BIGINT AS quantity,
        sum(net)::DECIMAL(24, 2) AS net, sum(profit)::DECIMAL(24, 2) AS profit,
        avg(net) AS avg_ticket, avg(margin_pct) AS avg_margin_pct
    FROM members
    GROUP BY 1, 2, 3
)
SELECT *, 100 * CASE report
    WHEN 'month' THEN (net - lag(net) OVER by_label) / nullif(lag(net) OVER by_label, 0)
    WHEN 'mix' THEN net / nullif(sum(net) OVER (PARTITION BY report, label), 0)
    WHEN 'channel' THEN net / nullif(sum(net) OVER (PARTITION BY report), 0)
END AS pct
FROM summed
WHERE report <> 'losing_products' OR profit < 0
WINDOW by_label AS (PARTITION BY report ORDER BY label)
QUALIFY report NOT LIKE 'best%'
    OR row_number() OVER (PARTITION BY report ORDER BY net DESC NULLS LAST, label NULLS LAST)
        <= if(report = 'best_products', 15, 10)
