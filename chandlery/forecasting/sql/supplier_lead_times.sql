WITH quotes AS (
    SELECT id_produto, arg_max(prazo_entrega_dias, row_no) AS quoted_days
    FROM erp_lead_times WHERE prazo_entrega_dias > 0 GROUP BY id_produto
), placed AS (
    SELECT *, if(data_entrega > data_pedido, data_entrega - data_pedido, NULL) AS took
    FROM erp_purchase_orders
)
SELECT id_produto AS product_id, quoted_days, count(id_pedido) AS n_orders, count(took) AS n_deliveries,
    avg(took) AS lead_days, stddev_samp(took) AS lead_days_std,
    100 * avg((took > quoted_days)::INT) AS late_pct,
    avg(custo_pedido_brl::DOUBLE) FILTER (custo_pedido_brl > 0) AS cost_per_order,
    coalesce(sum(quantidade) FILTER (data_entrega IS NULL AND quantidade > 0), 0)::BIGINT AS on_order
FROM placed FULL JOIN quotes USING (id_produto)
WHERE id_produto IS NOT NULL
GROUP BY 1, 2
