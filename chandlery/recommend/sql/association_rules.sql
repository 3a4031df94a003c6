SELECT array_to_string(rest.kit, ',') AS antecedent, consequent, whole.n_customers,
    100 * whole.n_customers / whole.everyone AS support_pct,
    whole.n_customers / rest.n_customers AS confidence,
    confidence * whole.everyone / single.n_customers AS lift
FROM (SELECT *, unnest(kit) AS consequent FROM frequent_sets) whole
JOIN frequent_sets rest ON rest.kit = [id FOR id IN whole.kit IF id <> consequent]
JOIN frequent_sets single ON single.kit = [consequent]
WHERE 2 * whole.n_customers >= rest.n_customers
