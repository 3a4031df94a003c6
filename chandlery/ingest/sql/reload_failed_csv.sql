WITH files AS (
    SELECT file_id, dataset, regexp_split_to_array(content, '\r?\n') AS lines,
        regexp_replace(lines[1], '^\x{FEFF}', '') = if(dataset = 'sales',
            'id;id_client;id_product;qtd;total;sale_date', 'name;price;code;actual_category') AS recovered
    FROM landing_files JOIN ingest_sources USING (file_id, dataset)
    WHERE status = 'failed' AND dataset IN ('sales', 'products')
), lines AS (
    SELECT file_id, dataset, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
    FROM files WHERE recovered
), judged AS (
    SELECT file_id, line_no, dataset,
        if(regexp_full_match(line || ';', '(("([^"]|"")*"|[^";]*);)+'),
            [nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')
             FOR cell IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^";]*);', 1)], NULL) AS cells,
        [cell IS NULL OR regexp_full_match(cell, '-?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL
         FOR cell IN cells] AS whole,
        if(dataset = 'sales' AND len(cells) = 6 AND cells[1] IS NOT NULL
            AND whole[1] AND whole[2] AND whole[3] AND whole[4]
            AND (cells[4] IS NULL OR try_cast(cells[4] AS INT) IS NOT NULL)
            AND (cells[5] IS NULL OR regexp_full_match(cells[5], '-?\d+(\.\d+)?')
                AND isfinite(try_cast(cells[5] AS DOUBLE))), cells, NULL) AS sale,
        if(dataset = 'products' AND len(cells) = 4 AND cells[3] IS NOT NULL AND whole[3], cells, NULL) AS product
    FROM lines WHERE line_no > 1 AND line <> ''
)
SELECT file_id, line_no, dataset, if(coalesce(sale, product) IS NULL, 'quarantined', 'loaded') AS outcome,
    sale[1]::BIGINT AS id, sale[2]::BIGINT AS id_client, sale[3]::BIGINT AS id_product,
    sale[4]::INT AS qtd, sale[5]::DOUBLE AS total, sale[6] AS sale_date,
    product[1] AS name, product[2] AS price, product[3]::BIGINT AS code, product[4] AS actual_category
FROM judged
UNION ALL BY NAME
SELECT file_id, 0 AS line_no, dataset, 'failed' AS outcome FROM files WHERE NOT recovered
