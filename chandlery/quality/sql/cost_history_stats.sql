SELECT count(*) AS n_records, count(*) - count(historic_data) AS n_null_lists,
    min(len(historic_data))::INT AS min_entries, avg(len(historic_data)) AS avg_entries,
    max(len(historic_data))::INT AS max_entries,
    (SELECT count(*) FROM price_entries WHERE NOT priced) AS n_unpriced,
    (SELECT count(*) FROM price_entries WHERE priced AND day IS NULL) AS n_undated,
    (SELECT count(*) FROM silver_costs WHERE unit_cost_brl IS NULL) AS n_without_cost,
    (SELECT count(DISTINCT code) FROM bronze_products
     WHERE code NOT IN (SELECT product_id FROM bronze_costs)) AS n_without_record
FROM bronze_costs
