-- `gold_dim_customers`, built anew from the feeds as they stand after all deliveries.
WITH bronze_customers AS (SELECT * FROM final_customers)
SELECT * FROM (<<gold_dim_customers>>)
