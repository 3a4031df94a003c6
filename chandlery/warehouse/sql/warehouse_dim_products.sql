SELECT id_produto AS product_id, sku, trim(nome_produto, blanks) AS product_name,
    trim(categoria, blanks) AS category, trim(subcategoria, blanks) AS subcategory,
    preco_custo AS unit_cost, preco_venda AS list_price,
    try_cast(round((((list_price - unit_cost) * 100)::HUGEINT * 100000
        // nullif((list_price * 100)::HUGEINT, 0))::DECIMAL(30, 0) * 0.001, 2)
        AS DECIMAL(14, 2)) AS unit_margin_pct,
    coalesce(estoque_atual, 0) AS stock, fornecedor AS supplier, unidade AS unit, true AS active
FROM white_space, (SELECT DISTINCT * FROM erp_products)
