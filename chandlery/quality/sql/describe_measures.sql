WITH numbers AS (
    SELECT unnest(['total', 'qtd']) AS measure, unnest([total, qtd]) AS x FROM bronze_sales
    UNION ALL
    SELECT unnest(['quantity', 'gross', 'net', 'cost', 'profit', 'margin_pct']),
        unnest([quantity, gross, net, cost, profit, margin_pct])::DOUBLE
    FROM gold_fact_sales
), measures AS (
    SELECT 'bronze' AS layer, unnest(['total', 'qtd']) AS measure
    UNION ALL SELECT 'gold', unnest(['quantity', 'gross', 'net', 'cost', 'profit', 'margin_pct'])
)
SELECT layer, measure, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
    max(x) AS maximum
FROM measures LEFT JOIN (SELECT * FROM numbers WHERE isfinite(x)) USING (measure)
GROUP BY layer, measure
