-- A month is scattered if it holds both stored and delivered sales.
SELECT year(sale_date)::INT AS year, month(sale_date)::INT AS month, count(*) AS n_sales,
    count(file_id) AS n_delivered, sum(net)::DECIMAL(24, 2) AS net,
    count(file_id) BETWEEN 1 AND count(*) - 1 AS compacted
FROM incremental_sales_load
GROUP BY ALL
