WITH grid AS (
    SELECT unnest((SELECT list(DISTINCT month) FROM silver_sales)) AS month, year
    FROM (SELECT DISTINCT year FROM silver_sales)
)
SELECT month, year, coalesce(sum(gross), 0)::DECIMAL(24, 2) AS net, count(sale_id) AS n_sales
FROM grid LEFT JOIN silver_sales USING (month, year)
GROUP BY month, year
