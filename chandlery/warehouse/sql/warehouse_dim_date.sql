WITH years AS (
    SELECT unnest([2023, 2024]) AS y
    UNION SELECT year(day) FROM erp_order_lines JOIN readable_dates ON text = data_venda
), days AS (
    SELECT unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY))::DATE AS d
    FROM years
)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS calendar_date, year(d)::INT AS year,
    ((month(d) + 5) // 6)::INT AS half, quarter(d)::INT AS quarter, month(d)::INT AS month,
    ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro',
     'Outubro', 'Novembro', 'Dezembro'][month(d)] AS month_name,
    (count(*) FILTER (isodow(d) = 1) OVER (PARTITION BY year(d) ORDER BY d))::INT AS week_of_year,
    day(d)::INT AS day_of_month, (isodow(d) - 1)::INT AS weekday,
    ['Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado', 'Domingo'][isodow(d)] AS weekday_name,
    isodow(d) >= 6 AS weekend, month(d) IN (12, 1, 2, 7) AS high_season
FROM days
