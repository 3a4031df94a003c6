-- The cost records with each product's last delivered cost in front of them.
SELECT row_no, product_id, historic_data FROM bronze_costs
UNION ALL
SELECT -(1::HUGEINT << 64), product_id, [{'start_date': NULL, 'usd_price': usd_price}]
FROM delivered_costs
