SELECT customer_id, c.full_name, c.city, c.state, email, coalesce(v.net, 0)::DECIMAL(24, 2) AS net,
    coalesce(n_sales, 0) AS n_sales,
    row_number() OVER (ORDER BY coalesce(v.net, 0) DESC, customer_id) AS rank
FROM gold_dim_customers c LEFT JOIN customer_value_pareto v USING (customer_id)
WHERE NOT email_valid
