WITH promises AS (
    SELECT order_id, store_id, promised_delivery_time AS deadline
    FROM order_updates
    WHERE promised_delivery_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at, update_id) = 1
),
confirmations AS (
    SELECT order_id, min(received_at) AS confirmed_at
    FROM order_updates
    WHERE actual_delivery_time IS NOT NULL
    GROUP BY order_id
)
SELECT *
FROM promises
LEFT JOIN confirmations USING (order_id)
WHERE deadline < (SELECT max(received_at) FROM order_updates)
  AND (confirmed_at IS NULL OR confirmed_at > deadline)
