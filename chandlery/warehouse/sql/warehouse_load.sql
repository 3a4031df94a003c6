SELECT object_name, n_rows AS rows_first, n_rows AS rows_second, net FROM warehouse_refresh
