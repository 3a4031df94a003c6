WITH depths AS (
    SELECT *, CASE
        WHEN year <> 2024 THEN 0
        WHEN month NOT IN (1, 2, 7, 12) THEN 1
        WHEN channel IS NULL THEN 2
        WHEN category IS NULL OR category NOT IN ('Eletrônicos', 'Propulsão') THEN 3
        WHEN state IS NULL THEN 4
        ELSE 5
    END AS n_passed
    FROM dashboard_frame
), offers AS (
    SELECT unnest(['year', 'month', 'channel', 'category', 'state', 'result']) AS facet,
        unnest([year::VARCHAR, month::VARCHAR, channel, category, state, 'all']) AS value,
        unnest(range(6)) AS n_before, n_passed, sale_id, net
    FROM depths
    UNION ALL SELECT 'result', 'all', 5, 5, NULL, NULL
)
SELECT facet, value, n_passed > least(n_before, 4) AS selected, count(sale_id) AS n_rows,
    coalesce(sum(net), 0)::DECIMAL(24, 2) AS net
FROM offers
WHERE n_passed >= n_before AND value IS NOT NULL
GROUP BY 1, 2, 3
