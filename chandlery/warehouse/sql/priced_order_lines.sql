-- The order-line fact without its arbitrary row ids.
WITH accepted AS (
    SELECT *, lower(trim(status_venda, blanks)) AS status,
        regexp_replace(lower(strip_accents(canal_venda)), '[^a-z]', '', 'g') AS letters
    FROM white_space, (SELECT DISTINCT * FROM erp_order_lines)
    JOIN readable_dates ON text = data_venda
    WHERE quantidade IS NOT NULL AND preco_unitario IS NOT NULL AND status <> ''
)
SELECT id_venda AS order_id, strftime(day, '%Y%m%d')::INT AS date_key, id_cliente AS customer_id,
    id_produto AS product_id, channel_id, channel, status, quantidade AS quantity,
    preco_unitario AS unit_price, coalesce(desconto_pct, 0)::DECIMAL(5, 2) AS discount_pct,
    try_cast(quantity * unit_price::DECIMAL(24, 2) AS DECIMAL(14, 2)) AS gross,
    try_cast(round(gross::DECIMAL(24, 2) * discount_pct * 0.01, 2) AS DECIMAL(14, 2))
        AS discount_value,
    try_cast(gross - discount_value AS DECIMAL(14, 2)) AS net,
    try_cast(quantity * preco_custo::DECIMAL(24, 2) AS DECIMAL(14, 2)) AS cost,
    try_cast(net - cost AS DECIMAL(14, 2)) AS profit,
    try_cast(round(((profit * 100)::HUGEINT * 100000
        // nullif((net * 100)::HUGEINT, 0))::DECIMAL(30, 0) * 0.001, 2)
        AS DECIMAL(14, 2)) AS margin_pct
FROM accepted
LEFT JOIN (SELECT DISTINCT id_produto, preco_custo FROM erp_products) USING (id_produto)
LEFT JOIN warehouse_dim_channel ON replace(channel, '_', '') = letters
