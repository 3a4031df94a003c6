SELECT table_name, row_no, record_id, reason, kept_row_no
FROM bronze_row_fates
WHERE reason IS NOT NULL
