SELECT month, quarter, coalesce(sum(gross), 0)::DECIMAL(24, 2) AS net, count(*) AS n_sales,
    avg(gross) AS avg_ticket, month IN (12, 1, 2, 7) AS high_season
FROM silver_sales
GROUP BY month, quarter
