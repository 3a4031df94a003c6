SELECT array_to_string(s.kit, ',') AS kit, len(s.kit)::INT AS n_products, n_customers,
    100 * n_customers / everyone AS support_pct
FROM frequent_sets s
WHERE len(s.kit) > 1
