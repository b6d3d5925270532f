-- The lines that have a product, and an order with a store.
SELECT i.*, store_id, order_time, order_time::DATE AS order_date
FROM order_items i
JOIN delivery_orders USING (order_id)
WHERE store_id IS NOT NULL AND product_id IS NOT NULL
