-- The category that each raw spelling stands for.
WITH cut AS (
    SELECT DISTINCT actual_category AS spelling, trim(actual_category, blanks) AS bare,
        regexp_split_to_array(bare, '[\t-\r\x{85}\p{Z}]+') AS pieces
    FROM white_space, bronze_products
    WHERE actual_category IS NOT NULL
), joined AS (
    SELECT spelling,
        if(len(pieces) >= 3 AND list_max([length(p) FOR p IN pieces]) <= 2,
           array_to_string(pieces, ''), bare) AS text,
        lower(strip_accents(text)) AS plain
    FROM cut
)
SELECT spelling, CASE
    WHEN plain LIKE '%eletr%' THEN 'Eletrônicos'
    WHEN plain LIKE '%propu%' OR plain LIKE 'prop%' THEN 'Propulsão'
    WHEN plain LIKE '%ancor%' OR plain LIKE '%encor%' THEN 'Ancoragem'
    ELSE array_to_string(
        [upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(text, '\pL+|\PL+')], '')
END AS category
FROM joined
