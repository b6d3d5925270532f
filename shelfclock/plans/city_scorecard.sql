-- A scorecard per city, in Spark SQL over the eight stored tables.
-- Every large table is summed per store or zone before it meets the cities.
WITH stores AS (
    SELECT store_id, city, zone FROM dark_stores WHERE city IS NOT NULL
),
store_riders AS (
    SELECT store_id, count(*) AS riders FROM riders GROUP BY store_id
),
store_orders AS (
    SELECT store_id,
           count(*) AS total_orders,
           count_if(actual_delivery_time > promised_delivery_time) AS breached_orders
    FROM delivery_orders
    GROUP BY store_id
),
store_sales AS (
    SELECT store_id, sum(quantity) AS units_sold
    FROM order_items JOIN delivery_orders USING (order_id)
    GROUP BY store_id
),
store_stock AS (
    SELECT store_id, sum(quantity * unit_cost) AS stock_cost
    FROM inventory_stock JOIN products USING (product_id)
    GROUP BY store_id
),
city_trade AS (
    SELECT city,
           count(*) AS stores,
           sum(riders) AS riders,
           sum(total_orders) AS total_orders,
           sum(breached_orders) AS breached_orders,
           sum(units_sold) AS units_sold,
           sum(stock_cost) AS stock_cost
    FROM stores
    LEFT JOIN store_riders USING (store_id)
    LEFT JOIN store_orders USING (store_id)
    LEFT JOIN store_sales USING (store_id)
    LEFT JOIN store_stock USING (store_id)
    GROUP BY city
),
city_customers AS (
    SELECT city, count(*) AS customers FROM customers GROUP BY city
),
zone_traffic AS (
    SELECT zone, count(*) AS readings
    FROM weather_traffic_flags
    WHERE traffic_level = 'high'
    GROUP BY zone
),
city_traffic AS (
    SELECT city, sum(readings) AS high_traffic_readings
    FROM (SELECT DISTINCT city, zone FROM stores) JOIN zone_traffic USING (zone)
    GROUP BY city
)
SELECT city,
       stores,
       coalesce(riders, 0) AS riders,
       coalesce(customers, 0) AS customers,
       coalesce(total_orders, 0) AS total_orders,
       coalesce(breached_orders, 0) AS breached_orders,
       coalesce(units_sold, 0) AS units_sold,
       CAST(coalesce(stock_cost, 0) AS DECIMAL(38, 2)) AS stock_cost,
       coalesce(high_traffic_readings, 0) AS high_traffic_readings
FROM city_trade
LEFT JOIN city_customers USING (city)
LEFT JOIN city_traffic USING (city)
