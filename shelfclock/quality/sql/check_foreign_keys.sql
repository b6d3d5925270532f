WITH missing (child_table, child_key, column_name, missing_id) AS (
    SELECT 'riders', rider_id, 'store_id', store_id
    FROM riders ANTI JOIN dark_stores USING (store_id)
    UNION ALL
    SELECT 'inventory_stock', stock_id, 'store_id', store_id
    FROM inventory_stock ANTI JOIN dark_stores USING (store_id)
    UNION ALL
    SELECT 'inventory_stock', stock_id, 'product_id', product_id
    FROM inventory_stock ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'delivery_orders', order_id, 'customer_id', customer_id
    FROM delivery_orders ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'delivery_orders', order_id, 'store_id', store_id
    FROM delivery_orders ANTI JOIN dark_stores USING (store_id)
    UNION ALL
    SELECT 'delivery_orders', order_id, 'rider_id', rider_id
    FROM delivery_orders ANTI JOIN riders USING (rider_id)
    UNION ALL
    SELECT 'order_items', order_item_id, 'order_id', order_id
    FROM order_items ANTI JOIN delivery_orders USING (order_id)
    UNION ALL
    SELECT 'order_items', order_item_id, 'product_id', product_id
    FROM order_items ANTI JOIN products USING (product_id)
)
SELECT * FROM missing WHERE missing_id IS NOT NULL
