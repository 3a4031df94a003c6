SELECT id AS sale_id, day AS sale_date, id_client AS customer_id, id_product AS product_id,
    qtd AS quantity, try_cast(total::VARCHAR AS DECIMAL(14, 2)) AS gross,
    'concluida' AS status, 0::DECIMAL(5, 2) AS discount_pct,
    year(day)::INT AS year, month(day)::INT AS month, quarter(day)::INT AS quarter,
    dayname(day) AS weekday
FROM kept_sales
