-- The exact columns beside the estimated quartiles.
SELECT state, year, count(*) AS n_sales, min(gross) AS minimum, max(gross) AS maximum
FROM silver_sales JOIN gold_dim_customers USING (customer_id)
WHERE gross IS NOT NULL
GROUP BY state, year
