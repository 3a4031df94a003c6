SELECT spelling, count(*) AS n_rows, category,
    category IN ('Eletrônicos', 'Propulsão', 'Ancoragem') AS canonical,
    count(*) OVER (PARTITION BY category) AS n_spellings,
    row_number() OVER (ORDER BY count(*) DESC, spelling) AS rank
FROM bronze_products JOIN spelling_categories ON spelling = actual_category
GROUP BY spelling, category
