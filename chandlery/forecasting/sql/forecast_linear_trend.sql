SELECT product_id, (first_day + to_months(step))::DATE AS month,
    if(step = 0, 'historico', 'previsao') AS kind, if(step = 0, actual, NULL) AS actual,
    intercept + slope * (t + step) AS fitted
FROM (SELECT *, unnest(range(if(t = n - 1, 7, 1)))::INT AS step FROM product_months)
