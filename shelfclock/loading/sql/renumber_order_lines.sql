SELECT order_item_id,
       order_id,
       row_number() OVER (ORDER BY order_time NULLS LAST, order_id NULLS LAST, order_item_id)
           AS new_item_id
FROM order_items
LEFT JOIN delivery_orders USING (order_id)
