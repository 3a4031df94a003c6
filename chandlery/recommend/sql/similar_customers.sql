WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS n FROM purchases QUALIFY n >= 3
), neighbours AS (
    SELECT a.customer_id, b.customer_id AS neighbour_id, count(*)::INT AS common_products,
        count(*) / (a.n + b.n - count(*)) AS similarity
    FROM sized a JOIN sized b USING (product_id)
    WHERE a.customer_id <> b.customer_id
    GROUP BY a.customer_id, b.customer_id, a.n, b.n
    HAVING similarity >= 0.5
)
SELECT customer_id, neighbour_id,
    (row_number() OVER (PARTITION BY customer_id ORDER BY similarity DESC, neighbour_id))::INT AS rank,
    common_products, similarity
FROM neighbours
QUALIFY rank <= 5
