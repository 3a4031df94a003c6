SELECT file_id, position,
    if(json_type(element, '$.full_name') = 'VARCHAR', element ->> '$.full_name', NULL) AS full_name,
    if(json_type(element, '$.location') = 'VARCHAR', element ->> '$.location', NULL) AS location,
    record_key AS code,
    if(json_type(element, '$.email') = 'VARCHAR', element ->> '$.email', NULL) AS email
FROM delivered_objects
WHERE dataset = 'customers'
