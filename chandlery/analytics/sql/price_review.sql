WITH paid_sales AS (
    SELECT product_id, sum(quantity) AS sold, (sum(net) * 100)::HUGEINT AS cents,
        count(*) FILTER (profit < 0) AS below
    FROM gold_fact_sales WHERE quantity > 0 AND net > 0 GROUP BY product_id
), priced AS (
    SELECT product_id, profit, list_price, unit_cost_brl, sold, cents, below,
        (unit_cost_brl * 100)::HUGEINT * sold AS cost_cents
    FROM loss_products
    LEFT JOIN silver_products USING (product_id)
    LEFT JOIN silver_costs USING (product_id)
    LEFT JOIN paid_sales USING (product_id)
)
SELECT product_id, profit, list_price, unit_cost_brl, coalesce(sold, 0)::BIGINT AS units,
    coalesce(below, 0) AS n_below_cost, cents / sold / 100 AS avg_price,
    100 * (cost_cents - cents) / cents AS increase_pct,
    if(list_price > 0 AND unit_cost_brl > 0, try_cast(try_cast(
        ((list_price * 100)::HUGEINT * cost_cents + cents - 1) // cents AS DECIMAL(30, 0)) * 0.01
        AS DECIMAL(14, 2)), NULL) AS break_even_price,
    CASE WHEN list_price < unit_cost_brl THEN 'listed_below_cost'
        WHEN cents < cost_cents THEN 'sold_below_cost' ELSE 'other' END AS cause
FROM priced
