WITH ledger AS {{daily_stock_balance}},
shelves AS (
    SELECT d.store_id, d.ledger_date, max_by(l.closing_balance, l.ledger_date) AS balance
    FROM (SELECT DISTINCT store_id, ledger_date FROM ledger) d
    JOIN ledger l ON l.store_id = d.store_id AND l.ledger_date <= d.ledger_date
    GROUP BY d.store_id, d.ledger_date, l.product_id
)
SELECT store_id,
       ledger_date,
       sum(greatest(balance, 0))::BIGINT AS units_on_hand,
       CASE WHEN capacity > 0
            THEN (20000 * units_on_hand + capacity) // (2 * capacity::BIGINT) * 0.01
       END::DECIMAL(24, 2) AS used_pct,
       units_on_hand > capacity AS over_capacity
FROM shelves
JOIN dark_stores USING (store_id)
GROUP BY store_id, ledger_date, capacity
