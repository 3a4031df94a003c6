-- The figures of the bronze profile; its type names and examples may take any form.
WITH counts AS (
    SELECT 'bronze_sales' AS table_name, count(*) AS n_rows,
        [count(COLUMNS(* EXCLUDE (row_no, received_at))),
         count(DISTINCT COLUMNS(* EXCLUDE (row_no, received_at)))]
    FROM bronze_sales
    UNION ALL BY NAME
    SELECT 'bronze_products' AS table_name, count(*) AS n_rows,
        [count(COLUMNS(* EXCLUDE (row_no))), count(DISTINCT COLUMNS(* EXCLUDE (row_no)))]
    FROM bronze_products
    UNION ALL BY NAME
    SELECT 'bronze_customers' AS table_name, count(*) AS n_rows,
        [count(COLUMNS(* EXCLUDE (row_no))), count(DISTINCT COLUMNS(* EXCLUDE (row_no)))]
    FROM bronze_customers
    UNION ALL BY NAME
    SELECT 'bronze_costs' AS table_name, count(*) AS n_rows,
        [count(COLUMNS(* EXCLUDE (row_no))), count(DISTINCT COLUMNS(* EXCLUDE (row_no)))]
    FROM bronze_costs
)
SELECT table_name, column_name, n_rows, (count(*) OVER (PARTITION BY table_name))::INT AS n_columns,
    n_rows - figures[1] AS n_null, 100 * n_null / nullif(n_rows, 0) AS null_pct,
    if(column_name <> 'historic_data', figures[2], NULL) AS n_distinct
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE figures)
