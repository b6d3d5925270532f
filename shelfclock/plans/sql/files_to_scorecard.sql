-- The accepted lines stand in for the three stored tables that the score reads.
WITH loaded AS (SELECT * FROM {{csv_verdicts}} WHERE reason IS NULL),
delivery_orders AS (
    SELECT order_id, store_id, order_time, promised_delivery_time, actual_delivery_time
    FROM loaded
    WHERE target_table = 'delivery_orders'
),
order_items AS (
    SELECT order_id, product_id, quantity FROM loaded WHERE target_table = 'order_items'
),
inventory_stock AS (
    SELECT store_id, product_id, quantity FROM loaded WHERE target_table = 'inventory_stock'
)
SELECT * FROM {{store_health_score}}
ORDER BY health_score_penalty DESC NULLS FIRST, store_id
