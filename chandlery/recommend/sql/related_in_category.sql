SELECT own.product_id,
    (row_number() OVER (PARTITION BY own.product_id ORDER BY other.net DESC, other.product_id))::INT
        AS rank,
    category, other.product_id AS related_id, other.product_name AS related_name, other.net,
    other.quantity
FROM (SELECT product_id, category FROM popularity_ranking) own
JOIN (SELECT * EXCLUDE (rank) FROM popularity_ranking) other USING (category)
WHERE own.product_id <> other.product_id
QUALIFY rank <= 5
