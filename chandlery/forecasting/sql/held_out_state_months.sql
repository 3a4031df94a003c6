-- The seasonal model's test months, with what happened and what a straight line predicts.
WITH sold AS (
    SELECT state, year * 12 + month - 1 AS t, sum(gross) AS amount, max(t) OVER () AS last_t
    FROM silver_sales JOIN gold_dim_customers USING (customer_id)
    GROUP BY state, t
), months AS (
    SELECT state, last_t - 5 AS first_test, unnest(range(min(t), last_t + 1)) AS t
    FROM sold
    GROUP BY state, last_t
    HAVING min(t) < first_test
), series AS (
    SELECT state, t, t >= first_test AS held_out, coalesce(amount, 0)::DECIMAL(24, 2) AS actual
    FROM months LEFT JOIN sold USING (state, t)
), lines AS (
    SELECT state, if(count(*) = 1, 0, regr_slope(actual, t)) AS slope, avg(actual) AS level,
        avg(t) AS middle
    FROM series
    WHERE NOT held_out
    GROUP BY state
)
SELECT state, make_date(t // 12, t % 12 + 1, 1) AS month, actual,
    level + slope * (t - middle) AS baseline
FROM series JOIN lines USING (state)
WHERE held_out
