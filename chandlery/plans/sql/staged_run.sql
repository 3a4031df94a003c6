SELECT 'ingestion' AS stage, 'bronze_sales' AS output, count(*) AS n_rows FROM bronze_sales
UNION ALL SELECT 'ingestion', 'bronze_products', count(*) FROM bronze_products
UNION ALL SELECT 'ingestion', 'bronze_customers', count(*) FROM bronze_customers
UNION ALL SELECT 'ingestion', 'bronze_costs', count(*) FROM bronze_costs
UNION ALL SELECT 'transformation', 'silver_sales', count(*) FROM silver_sales
UNION ALL SELECT 'transformation', 'silver_products', count(*) FROM silver_products
UNION ALL SELECT 'transformation', 'silver_customers', count(*) FROM silver_customers
UNION ALL SELECT 'transformation', 'silver_costs', count(*) FROM silver_costs
UNION ALL SELECT 'transformation', 'gold_fact_sales', count(*) FROM gold_fact_sales
UNION ALL SELECT 'transformation', 'gold_dim_customers', count(*) FROM gold_dim_customers
UNION ALL SELECT 'transformation', 'gold_dim_products', count(*) FROM gold_dim_products
UNION ALL SELECT 'analysis', 'analysis_report', count(*) FROM analysis_report
UNION ALL SELECT 'forecast', 'forecast_report', count(*) FROM forecast_report
UNION ALL SELECT 'recommendation', 'recommendation_report', count(*) FROM recommendation_report
