-- Every JSON file that is one array or object, as the list of its elements.
SELECT file_id, dataset,
    if(json_type(document) = 'ARRAY', json_extract(document, '$[*]'), [document]) AS elements
FROM (
    SELECT file_id, dataset, if(json_valid(content), content, 'null')::JSON AS document
    FROM landing_files
    WHERE dataset IN ('customers', 'costs')
)
WHERE json_type(document) IN ('ARRAY', 'OBJECT')
