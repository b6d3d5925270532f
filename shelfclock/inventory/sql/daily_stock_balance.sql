WITH days AS (
    SELECT store_id, product_id, ledger_date,
           coalesce(sum(received), 0)::BIGINT AS units_in,
           coalesce(sum(sold), 0)::BIGINT AS units_out
    FROM {{movements}}
    WHERE ledger_date IS NOT NULL AND coalesce(received, sold) IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(units_in - units_out) OVER to_date)::BIGINT AS closing_balance
FROM days
WINDOW to_date AS (PARTITION BY store_id, product_id ORDER BY ledger_date)
