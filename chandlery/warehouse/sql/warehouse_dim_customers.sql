SELECT id_cliente AS customer_id,
    array_to_string([upper(w[1]) || lower(w[2:])
        FOR w IN regexp_extract_all(trim(nome_completo, blanks), '\pL+|\PL+')], '') AS full_name,
    email,
    coalesce(regexp_full_match(trim(email, blanks), '[^@]+@[^@]+\.[^@]+')
        AND NOT regexp_matches(trim(email, blanks), '[\t-\r\x{85}\p{Z}]'), false) AS email_valid,
    trim(cidade, blanks) AS city,
    (SELECT min(uf) FROM state_names WHERE lower(strip_accents(trim(estado, blanks)))
        IN (lower(uf), lower(strip_accents(state_name)))) AS state,
    segmento_cliente AS segment, canal_aquisicao AS acquisition_channel, day AS registered_on,
    true AS active
FROM white_space, (SELECT DISTINCT * FROM erp_customers)
LEFT JOIN readable_dates ON text = data_cadastro
