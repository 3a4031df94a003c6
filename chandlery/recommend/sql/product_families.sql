WITH RECURSIVE products AS (
    SELECT product_id, count(*) AS buyers FROM purchases GROUP BY product_id
), links AS (
    SELECT pair.product_id, related_id
    FROM co_purchases pair
    JOIN products a ON a.product_id = pair.product_id
    JOIN products b ON b.product_id = related_id
    WHERE common_customers >= 2 AND 5 * common_customers >= a.buyers + b.buyers - common_customers
), reached AS (
    SELECT product_id, product_id AS member FROM products
    UNION
    SELECT reached.product_id, related_id FROM reached JOIN links ON links.product_id = member
)
SELECT product_id, min(member) AS family_id, count(*) AS family_size,
    (SELECT count(*) FROM links WHERE links.product_id = reached.product_id) AS n_links
FROM reached
GROUP BY product_id
