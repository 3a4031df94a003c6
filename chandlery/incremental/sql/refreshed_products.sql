-- `gold_dim_products`, built anew from the feeds as they stand after all deliveries.
WITH bronze_products AS (SELECT * FROM final_products),
    bronze_costs AS (SELECT * FROM final_costs)
SELECT * FROM (<<gold_dim_products>>)
