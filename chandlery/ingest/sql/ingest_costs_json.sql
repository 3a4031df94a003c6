WITH records AS (
    SELECT *, if(json_type(element, '$.historic_data') = 'ARRAY',
        json_extract(element, '$.historic_data[*]'), []) AS history
    FROM delivered_objects
    WHERE dataset = 'costs'
), entries AS (
    SELECT *, unnest(if(len(history) = 0, [0], range(1, len(history) + 1)))::INT AS entry_no
    FROM records
)
SELECT file_id, position, entry_no, record_key AS product_id,
    if(json_type(history[entry_no], '$.start_date') = 'VARCHAR',
       history[entry_no] ->> '$.start_date', NULL) AS start_date,
    if(json_type(history[entry_no], '$.usd_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
       try_cast(history[entry_no] ->> '$.usd_price' AS DOUBLE), NULL) AS usd_price
FROM entries
