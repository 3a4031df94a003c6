WITH years AS (
    SELECT year, sum(net)::DECIMAL(24, 2) AS net, sum(profit)::DECIMAL(24, 2) AS profit,
        sum(quantity)::BIGINT AS quantity, sum(n_sales)::BIGINT AS n_sales
    FROM monthly_revenue
    GROUP BY year
)
SELECT *, 100 * profit / nullif(net, 0) AS margin_pct,
    100 * (net - lag(net) OVER in_time) / nullif(lag(net) OVER in_time, 0) AS change_pct
FROM years
WINDOW in_time AS (ORDER BY year)
