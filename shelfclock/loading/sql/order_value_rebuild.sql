SELECT order_id,
       count(order_item_id) AS line_count,
       sum(quantity::BIGINT * price_at_order)::DECIMAL(38, 2) AS order_value,
       o.order_value AS recorded_value,
       sum(quantity::BIGINT * price_at_order) IS DISTINCT FROM o.order_value AS changed
FROM delivery_orders o
LEFT JOIN order_items USING (order_id)
GROUP BY order_id, o.order_value
