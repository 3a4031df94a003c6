SELECT sale_id, f.sale_date, customer_id, product_id, channel, quantity, net, cost, profit,
    margin_pct, row_no
FROM gold_fact_sales f JOIN kept_sales ON id = sale_id
