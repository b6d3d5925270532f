SELECT *, if(order_id IN (SELECT order_id FROM delivery_orders), 'updated', 'inserted') AS origin
FROM {{latest_updates}}
UNION ALL
SELECT *, 'kept' FROM delivery_orders ANTI JOIN order_updates USING (order_id)
