SELECT o.*, nullif(city, '') AS city, nullif(zone, '') AS zone
FROM delivery_orders o
LEFT JOIN dark_stores USING (store_id)
