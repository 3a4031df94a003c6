WITH findings AS (
    SELECT 'erp_customers' AS table_name, count(*) AS n_rows, unnest([
        ('nome_completo', 'not_null', count(*) - count(nome_completo)),
        ('id_cliente', 'unique', count(id_cliente) - count(DISTINCT id_cliente))]) AS finding
    FROM erp_customers
    UNION ALL
    SELECT 'erp_products', count(*), unnest([
        ('nome_produto', 'not_null', count(*) - count(nome_produto)),
        ('categoria', 'not_null', count(*) - count(categoria)),
        ('id_produto', 'unique', count(id_produto) - count(DISTINCT id_produto)),
        ('sku', 'unique', count(sku) - count(DISTINCT sku)),
        ('nome_produto', 'length', count(*) FILTER (length(nome_produto) > 150))])
    FROM erp_products
    UNION ALL
    SELECT 'erp_order_lines', count(*), unnest([
        ('id_venda', 'not_null', count(*) - count(id_venda)),
        ('quantidade', 'not_null', count(*) - count(quantidade)),
        ('preco_unitario', 'not_null', count(*) - count(preco_unitario)),
        ('status_venda', 'not_null', count(*) - count(status_venda)),
        ('id_cliente', 'reference',
         count(id_cliente) FILTER (id_cliente NOT IN (SELECT id_cliente FROM erp_customers))),
        ('id_produto', 'reference',
         count(id_produto) FILTER (id_produto NOT IN (SELECT id_produto FROM erp_products))),
        ('data_venda', 'reference', count(data_venda) - count(*) FILTER (year(day) IN (2023, 2024)))])
    FROM erp_order_lines LEFT JOIN readable_dates ON text = data_venda
)
SELECT table_name, finding[1] AS column_name, finding[2] AS rule, n_rows,
    finding[3] AS n_violations, n_violations = 0 AS passed
FROM findings
