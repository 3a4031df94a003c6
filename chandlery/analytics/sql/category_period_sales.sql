-- The exact columns beside the estimated buyers.
SELECT category, period, count(*) AS n_sales
FROM (SELECT *, unnest([year_month, year::VARCHAR, 'all']) AS period FROM dashboard_frame)
WHERE customer_id IS NOT NULL AND category IS NOT NULL
GROUP BY category, period
