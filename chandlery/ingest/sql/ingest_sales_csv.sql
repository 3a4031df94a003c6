SELECT file_id, line_no, try_cast(cells[1] AS BIGINT) AS id,
    try_cast(cells[2] AS BIGINT) AS id_client, try_cast(cells[3] AS BIGINT) AS id_product,
    try_cast(cells[4] AS INT) AS qtd, try_cast(cells[5] AS DOUBLE) AS total, cells[6] AS sale_date
FROM delivered_lines
WHERE dataset = 'sales' AND line_no > 1 AND len(cells) = 6
    AND regexp_full_match(cells[1], '-?\d+') AND id IS NOT NULL
    AND (cells[2] IS NULL OR regexp_full_match(cells[2], '-?\d+') AND id_client IS NOT NULL)
    AND (cells[3] IS NULL OR regexp_full_match(cells[3], '-?\d+') AND id_product IS NOT NULL)
    AND (cells[4] IS NULL OR regexp_full_match(cells[4], '-?\d+') AND qtd IS NOT NULL)
    AND (cells[5] IS NULL OR regexp_full_match(cells[5], '-?\d+(\.\d+)?') AND isfinite(total))
