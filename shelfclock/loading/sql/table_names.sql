SELECT unnest([
    'customers', 'dark_stores', 'products', 'riders',
    'inventory_stock', 'delivery_orders', 'order_items', 'weather_traffic_flags'
]) AS table_name
