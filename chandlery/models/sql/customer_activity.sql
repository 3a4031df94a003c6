-- The three measures from which segments are learnt.
SELECT customer_id, count(*) AS n_sales, coalesce(sum(gross), 0)::DECIMAL(24, 2) AS net,
    (latest - max(sale_date))::INT AS idle_days
FROM (SELECT *, max(sale_date) OVER () AS latest FROM silver_sales)
WHERE customer_id IS NOT NULL
GROUP BY customer_id, latest
