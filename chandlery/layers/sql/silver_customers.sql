WITH cut AS (
    SELECT *, (SELECT list(uf) FROM state_names) AS codes,
        -- A hyphen between two white space characters separates like a bar.
        trim(location, blanks) AS bare,
        array_to_string([
            if(bare[i] = '-' AND i BETWEEN 2 AND length(bare) - 1
               AND contains(blanks, bare[i - 1]) AND contains(blanks, bare[i + 1]), '|', bare[i])
            FOR i IN range(1, length(bare) + 1)], '') AS barred,
        [trim(p, blanks) FOR p IN regexp_split_to_array(barred, '[/,|]')] AS pieces
    FROM white_space, bronze_customers
)
SELECT row_no, code AS customer_id,
    array_to_string([upper(w[1]) || lower(w[2:])
        FOR w IN regexp_extract_all(trim(full_name, blanks), '\pL+|\PL+')], '') AS full_name,
    email,
    coalesce(regexp_full_match(trim(email, blanks), '[^@]+@[^@]+\.[^@]+')
        AND NOT regexp_matches(trim(email, blanks), '[\t-\r\x{85}\p{Z}]'), false) AS email_valid,
    coalesce(nullif(array_to_string(
        [p FOR p IN pieces IF p <> '' AND NOT list_contains(codes, upper(p))], ', '), ''),
        'Desconhecida') AS city,
    coalesce(list_last([upper(p) FOR p IN pieces IF list_contains(codes, upper(p))]), 'NA') AS state
FROM cut
