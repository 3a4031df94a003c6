SELECT product_id, first_day AS month, 'historico' AS kind, actual,
    if(t >= 2, last3, NULL) AS moving_average, last3 AS partial_average, NULL::DOUBLE AS forecast
FROM product_months
UNION ALL
SELECT product_id, (first_day + to_months(unnest([1, 2, 3])))::DATE, 'previsao', NULL, NULL, NULL, last3
FROM product_months
WHERE t = n - 1
