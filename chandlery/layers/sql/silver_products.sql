WITH first_rows AS (
    SELECT code, trim(name, blanks) AS product_name, actual_category,
        replace(trim(replace(price, 'R$', ''), blanks), ' ', '') AS bare,
        if(contains(bare, ','), replace(replace(bare, '.', ''), ',', '.'), bare) AS number
    FROM white_space, bronze_products
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY row_no) = 1
)
SELECT code AS product_id, product_name,
    if(regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)'),
       try_cast(number AS DECIMAL(14, 2)), NULL) AS list_price,
    coalesce(category, 'Outros') AS category
FROM first_rows LEFT JOIN spelling_categories ON spelling = actual_category
