WITH balances AS (
    SELECT *, sum(profit) OVER (PARTITION BY product_id ORDER BY row_no) AS balance
    FROM stream_gold_fact
    WHERE product_id IS NOT NULL AND profit IS NOT NULL
)
SELECT sale_id, product_id, row_number() OVER (PARTITION BY product_id ORDER BY row_no) AS alert_no,
    row_no, balance::DECIMAL(24, 2) AS balance
FROM balances
WHERE balance < 0 AND balance - profit >= 0
