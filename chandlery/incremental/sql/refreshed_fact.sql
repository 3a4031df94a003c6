-- `gold_fact_sales`, built anew from the feeds as they stand after all deliveries.
WITH bronze_sales AS (SELECT * FROM final_sales),
    bronze_customers AS (SELECT * FROM final_customers),
    bronze_costs AS (SELECT * FROM final_costs)
SELECT * FROM (<<gold_fact_sales>>)
