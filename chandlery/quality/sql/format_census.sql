WITH counts AS (
    SELECT 'sale_date' AS column_name, unnest(['iso', 'day_first', 'other']) AS pattern,
        unnest([count(*) FILTER (shape = '####-##-##'), count(*) FILTER (shape = '##-##-####'),
            count(*) FILTER (shape IS NULL OR shape NOT IN ('####-##-##', '##-##-####'))]) AS n_rows,
        count(*) AS of_rows
    FROM (SELECT regexp_replace(replace(sale_date, '#', '?'), '\d', '#', 'g') AS shape FROM bronze_sales)
    UNION ALL
    SELECT 'location', unnest(['comma', 'slash', 'dash']),
        unnest([count(*) FILTER (location LIKE '%,%'), count(*) FILTER (location LIKE '%/%'),
            count(*) FILTER (location LIKE '% - %')]), count(*)
    FROM bronze_customers
    UNION ALL
    SELECT 'email', unnest(['valid', 'invalid']),
        unnest([count(*) FILTER (email_valid), count(*) FILTER (NOT email_valid)]), count(*)
    FROM silver_customers
)
SELECT column_name, pattern, n_rows, 100 * n_rows / nullif(of_rows, 0) AS pct FROM counts
