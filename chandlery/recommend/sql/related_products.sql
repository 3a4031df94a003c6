SELECT product_id,
    (row_number() OVER (PARTITION BY product_id ORDER BY common_customers DESC, related_id))::INT
        AS rank,
    related_id, common_customers, times_bought
FROM co_purchases
QUALIFY rank <= 5
