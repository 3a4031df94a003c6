SELECT (isodow(sale_date) - 1)::INT AS weekday,
    ['Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado', 'Domingo'][isodow(sale_date)]
        AS weekday_name,
    coalesce(sum(gross), 0)::DECIMAL(24, 2) AS net, count(*) AS n_sales, avg(gross) AS avg_ticket,
    count(*) > median(count(*)) OVER () AS busy
FROM silver_sales
GROUP BY 1, 2
