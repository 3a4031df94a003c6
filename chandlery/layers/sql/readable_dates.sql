-- Every date text of the sources that is a year-month-day or a day-month-year, with its day.
WITH texts AS (
    SELECT sale_date AS text FROM bronze_sales
    UNION SELECT data_venda FROM erp_order_lines
    UNION SELECT data_cadastro FROM erp_customers
    UNION SELECT data_importacao FROM erp_imports
), bare AS (
    SELECT text, trim(text, blanks) AS bare FROM white_space, texts
)
SELECT text, CASE
    WHEN regexp_full_match(bare, '\d{4}-\d\d?-\d\d?') THEN try_strptime(bare, '%Y-%m-%d')
    WHEN regexp_full_match(bare, '\d\d?-\d\d?-\d{4}') THEN try_strptime(bare, '%d-%m-%Y')
END::DATE AS day
FROM bare
WHERE day >= DATE '0001-01-01'
