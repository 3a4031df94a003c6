WITH stored AS (
    SELECT count(*) AS n_sales,
        count(*) FILTER (new.sale_id IS NULL) AS sale_lost,
        count(new.sale_id) FILTER (old.net IS DISTINCT FROM new.net) AS revenue_changed,
        count(*) FILTER (old.profit >= 0 AND new.profit < 0) AS turned_to_loss
    FROM gold_fact_sales AS old LEFT JOIN refreshed_fact AS new ON old.sale_id = new.sale_id
), added AS (
    SELECT count(*) AS n_sales,
        count(*) FILTER (sale.net IS NULL OR sale.net <= 0) AS without_revenue,
        count(*) - count(sale.cost) AS without_cost,
        count(*) - count(customer.customer_id) AS unknown_customer,
        count(*) - count(product.product_id) AS unknown_product
    FROM refreshed_fact AS sale
    ANTI JOIN gold_fact_sales USING (sale_id)
    LEFT JOIN refreshed_customers AS customer ON customer.customer_id = sale.customer_id
    LEFT JOIN refreshed_products AS product ON product.product_id = sale.product_id
), counted AS (
    FROM (UNPIVOT stored ON COLUMNS(* EXCLUDE (n_sales)) INTO NAME check_name VALUE n_failed)
    UNION ALL
    FROM (UNPIVOT added ON COLUMNS(* EXCLUDE (n_sales)) INTO NAME check_name VALUE n_failed)
)
SELECT check_name, n_sales, n_failed, CASE
        WHEN check_name IN ('sale_lost', 'revenue_changed') THEN 0
        WHEN check_name = 'without_cost' THEN 25
        ELSE 10
    END::DOUBLE AS max_pct,
    100 * n_failed <= max_pct * n_sales AS passed,
    bool_and(passed) OVER () AS accepted
FROM counted
