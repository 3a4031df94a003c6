WITH others AS (
    SELECT DISTINCT regexp_replace(lower(strip_accents(canal_venda)), '[^a-z]', '', 'g') AS channel
    FROM erp_order_lines
    WHERE channel NOT IN ('', 'lojafisica', 'ecommerce')
)
SELECT channel, (2 + row_number() OVER (ORDER BY channel))::INT AS channel_id, false AS preset
FROM others
UNION ALL VALUES ('loja_fisica', 1, true), ('ecommerce', 2, true)
