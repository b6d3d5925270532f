WITH days AS (
    SELECT *, min(ledger_date) FILTER (closing_balance >= 0) OVER onward AS recovered_on
    FROM {{daily_stock_balance}}
    WINDOW onward AS (PARTITION BY store_id, product_id ORDER BY ledger_date DESC)
)
SELECT store_id,
       product_id,
       min(ledger_date) AS spell_start,
       recovered_on,
       (recovered_on - spell_start)::INT AS spell_days,
       -min(closing_balance) AS deepest_shortfall
FROM days
WHERE closing_balance < 0
GROUP BY store_id, product_id, recovered_on
