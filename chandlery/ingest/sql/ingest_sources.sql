WITH loaded AS (
    SELECT file_id, count(*) FILTER (line_no > 1 AND line <> '') AS n FROM delivered_lines GROUP BY 1
    UNION ALL
    SELECT file_id, len(elements) FROM delivered_documents
)
SELECT file_id, dataset,
    CASE WHEN content IS NULL THEN 'missing' WHEN n IS NULL THEN 'failed' ELSE 'loaded' END AS status,
    coalesce(n, 0) AS n_records
FROM landing_files LEFT JOIN loaded USING (file_id)
