WITH shipments AS (
    SELECT id_produto AS product_id, id_importacao, day,
        round((custo_produto_usd + coalesce(custo_frete_usd, 0)
            + coalesce(custo_seguro_usd, 0))::DECIMAL(24, 2) * coalesce(taxa_cambio, 5.10)
            + coalesce(custo_impostos_brl, 0), 2)::DECIMAL(24, 2) AS landed
    FROM (SELECT DISTINCT * FROM erp_imports) LEFT JOIN readable_dates ON text = data_importacao
    WHERE id_produto IS NOT NULL
), latest AS (
    SELECT product_id, day AS last_date, landed AS last_landed FROM shipments
    WHERE day IS NOT NULL AND landed IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY day DESC, id_importacao DESC) = 1
)
SELECT product_id, count(*) AS n_shipments, count(landed) AS n_priced, avg(landed) AS avg_landed,
    last_date, last_landed, unit_cost AS master_cost, (last_landed - unit_cost)::DECIMAL(24, 2) AS gap
FROM shipments
LEFT JOIN latest USING (product_id)
LEFT JOIN warehouse_dim_products USING (product_id)
GROUP BY ALL
