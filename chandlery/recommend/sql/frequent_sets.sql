-- Every set of one to five products with enough buyers; `everyone` counts all customers.
WITH RECURSIVE owned AS (
    SELECT customer_id, [product_id] AS kit,
        (SELECT count(DISTINCT customer_id) FROM silver_sales) AS everyone
    FROM purchases
    UNION ALL
    SELECT customer_id, list_append(kit, product_id), everyone
    FROM owned JOIN purchases USING (customer_id)
    WHERE product_id > kit[-1] AND len(kit) < 5
    QUALIFY 1000 * count(*) OVER (PARTITION BY kit, product_id) >= greatest(20000, everyone)
)
SELECT kit, everyone, count(*) AS n_customers FROM owned GROUP BY kit, everyone
