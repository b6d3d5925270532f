WITH hours AS (
    SELECT store_id,
           order_hour,
           count(*) AS total_orders,
           count(*) FILTER (breached) AS breached_orders,
           count(*) FILTER (traffic_level = 'high') AS high_traffic_orders,
           count(DISTINCT (order_date, rider_id)) FILTER (rider_id IS NOT NULL) AS rider_hours
    FROM {{order_conditions}}
    WHERE store_id IS NOT NULL AND order_time IS NOT NULL
    GROUP BY ALL
    HAVING breached_orders > 0
)
SELECT store_id,
       order_hour,
       row_number() OVER (PARTITION BY store_id ORDER BY breached_orders DESC, order_hour)::INT
           AS priority,
       total_orders, breached_orders, high_traffic_orders, rider_hours,
       total_orders / nullif(rider_hours, 0) AS orders_per_rider_hour
FROM hours
QUALIFY priority <= 3
