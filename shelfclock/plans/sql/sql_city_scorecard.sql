WITH city_orders AS (SELECT * FROM {{order_facts}} JOIN dark_stores USING (store_id))
SELECT city,
       stores,
       (SELECT count(*) FROM riders JOIN dark_stores USING (store_id) WHERE city = c.city)
           AS riders,
       (SELECT count(*) FROM customers WHERE city = c.city) AS customers,
       (SELECT count(*) FROM city_orders WHERE city = c.city) AS total_orders,
       (SELECT count(*) FROM city_orders WHERE city = c.city AND breached) AS breached_orders,
       (SELECT coalesce(sum(quantity), 0)::BIGINT
        FROM order_items JOIN city_orders USING (order_id)
        WHERE city = c.city) AS units_sold,
       (SELECT coalesce(sum(quantity::BIGINT * unit_cost), 0)::DECIMAL(38, 2)
        FROM inventory_stock JOIN products USING (product_id) JOIN dark_stores USING (store_id)
        WHERE city = c.city) AS stock_cost,
       (SELECT count(DISTINCT flag_id)
        FROM weather_traffic_flags JOIN dark_stores USING (zone)
        WHERE city = c.city AND traffic_level = 'high') AS high_traffic_readings
FROM (SELECT city, count(*) AS stores FROM dark_stores WHERE city IS NOT NULL GROUP BY city) c
