WITH entries AS (
    SELECT 'delivery_orders' AS table_name,
           order_id AS row_key,
           min(order_id) OVER alike AS original_key,
           count(*) OVER alike AS copies
    FROM delivery_orders
    WINDOW alike AS (
        PARTITION BY customer_id, store_id, rider_id,
                     order_time, promised_delivery_time, actual_delivery_time, order_value
    )
    UNION ALL
    SELECT 'inventory_stock', stock_id, min(stock_id) OVER same, count(*) OVER same
    FROM inventory_stock
    WINDOW same AS (PARTITION BY store_id, product_id, stock_in_date, quantity, batch_id)
)
SELECT * FROM entries WHERE row_key <> original_key
