WITH before_segment AS (
    SELECT * FROM warehouse_wide_view
    WHERE year = 2024 AND channel IS NOT NULL AND category IS NOT NULL AND segment IS NOT NULL
), before_state AS (
    SELECT * FROM before_segment WHERE segment IN ('passeio', 'regata', 'oficina') AND state IS NOT NULL
), passed AS (
    SELECT * FROM before_state WHERE status = 'concluida'
), members AS (
    SELECT 'segment_offered' AS section, segment AS label, * FROM before_segment
    UNION ALL SELECT 'state_offered', state, * FROM before_state
    UNION ALL SELECT 'segment', segment, * FROM passed
    UNION ALL SELECT 'state', state, * FROM passed
    UNION ALL SELECT 'top_customer', customer_id, * FROM passed
    UNION ALL SELECT 'total', 'all', * FROM passed
    UNION ALL BY NAME SELECT 'total' AS section, 'all' AS label
), groups AS (
    SELECT section, label, any_value(if(section = 'top_customer', customer_name, NULL)) AS customer_name,
        count(order_id) AS n_lines, count(DISTINCT order_id) AS n_orders,
        count(DISTINCT customer_id) AS n_customers, coalesce(sum(net), 0)::DECIMAL(24, 2) AS net
    FROM members GROUP BY section, label
)
SELECT *, if(section LIKE '%offered', NULL, 100 * net / nullif((SELECT sum(net) FROM passed), 0)) AS share_pct
FROM groups
QUALIFY section <> 'top_customer' OR row_number() OVER (PARTITION BY section ORDER BY net DESC, label) <= 10
