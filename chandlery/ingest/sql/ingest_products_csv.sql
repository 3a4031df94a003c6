SELECT file_id, line_no, cells[1] AS name, cells[2] AS price, try_cast(cells[3] AS BIGINT) AS code,
    cells[4] AS actual_category
FROM delivered_lines
WHERE dataset = 'products' AND line_no > 1 AND len(cells) = 4
    AND regexp_full_match(cells[3], '-?\d+') AND code IS NOT NULL
