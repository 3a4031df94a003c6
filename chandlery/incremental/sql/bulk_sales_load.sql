SELECT * FROM incremental_sales_load WHERE file_id IS NOT NULL
