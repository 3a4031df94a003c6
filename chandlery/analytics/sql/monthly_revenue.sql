WITH months AS (
    SELECT year, month, strftime(sale_date, '%Y-%m') AS year_month,
        coalesce(sum(net), 0)::DECIMAL(24, 2) AS net, coalesce(sum(profit), 0)::DECIMAL(24, 2) AS profit,
        count(*) AS n_sales, coalesce(sum(quantity), 0)::BIGINT AS quantity
    FROM gold_fact_sales
    GROUP BY 1, 2, 3
)
SELECT *, 100 * profit / nullif(net, 0) AS margin_pct,
    100 * (net - lag(net) OVER in_time) / nullif(lag(net) OVER in_time, 0) AS change_pct,
    (sum(net) OVER in_time)::DECIMAL(24, 2) AS cumulative_net
FROM months
WINDOW in_time AS (ORDER BY year, month)
