SELECT scope, (row_number() OVER (PARTITION BY scope ORDER BY net DESC, customer_id))::INT AS rank,
    customer_id, full_name, city, state, net, profit, n_sales, quantity
FROM (SELECT * EXCLUDE (rank), unnest(['all', state]) AS scope FROM customer_value_pareto)
QUALIFY rank <= 10
