-- Every line of every CSV file that has the right header, with its fields if it can be split.
WITH files AS (
    SELECT file_id, dataset, regexp_split_to_array(content, '\r?\n') AS lines
    FROM landing_files
    WHERE regexp_replace(lines[1], '^\x{FEFF}', '') = CASE dataset
        WHEN 'sales' THEN 'id,id_client,id_product,qtd,total,sale_date'
        WHEN 'products' THEN 'name,price,code,actual_category' END
), lines AS (
    SELECT file_id, dataset, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
    FROM files
)
SELECT *, if(regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+'),
    [nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')
     FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)], NULL) AS cells
FROM lines
