-- Every field of the stored tables as text, with the key of its row.
WITH stored AS (
    SELECT 'customers' AS table_name, customer_id AS row_key, to_json(t) AS fields FROM customers t
    UNION ALL SELECT 'dark_stores', store_id, to_json(t) FROM dark_stores t
    UNION ALL SELECT 'products', product_id, to_json(t) FROM products t
    UNION ALL SELECT 'riders', rider_id, to_json(t) FROM riders t
    UNION ALL SELECT 'inventory_stock', stock_id, to_json(t) FROM inventory_stock t
    UNION ALL SELECT 'delivery_orders', order_id, to_json(t) FROM delivery_orders t
    UNION ALL SELECT 'order_items', order_item_id, to_json(t) FROM order_items t
    UNION ALL SELECT 'weather_traffic_flags', flag_id, to_json(t) FROM weather_traffic_flags t
)
SELECT table_name, row_key, json_keys(fields)[1] AS key_name, column_name,
       json_extract_string(fields, column_name) AS field_text
FROM (SELECT *, unnest(json_keys(fields)) AS column_name FROM stored)
