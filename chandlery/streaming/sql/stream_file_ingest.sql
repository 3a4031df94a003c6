WITH good AS (
    SELECT file_id, count(*) AS n FROM (
        SELECT file_id FROM ingest_sales_csv
        UNION ALL SELECT file_id FROM ingest_products_csv
        UNION ALL SELECT file_id FROM delivered_objects
    )
    GROUP BY file_id
)
SELECT dataset, make_timestamp(epoch_us(dropped_at))::DATE AS drop_date, count(*) AS n_files,
    count(*) FILTER (status = 'loaded') AS n_loaded, count(*) FILTER (status = 'failed') AS n_failed,
    count(*) FILTER (status = 'missing') AS n_missing, coalesce(sum(n), 0)::BIGINT AS n_good,
    sum(n_records)::BIGINT - n_good AS n_quarantined
FROM landing_files JOIN ingest_sources USING (file_id, dataset) LEFT JOIN good USING (file_id)
GROUP BY 1, 2
