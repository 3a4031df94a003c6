-- The JSON elements that are objects with a whole number as their key.
WITH elements AS (
    SELECT file_id, dataset, generate_subscripts(elements, 1)::INT AS position,
        unnest(elements) AS element, if(dataset = 'costs', '$.product_id', '$.code') AS key_path
    FROM delivered_documents
)
SELECT file_id, dataset, position, element, try_cast(element ->> key_path AS BIGINT) AS record_key
FROM elements
WHERE json_type(element, key_path) IN ('BIGINT', 'UBIGINT') AND record_key IS NOT NULL
