SELECT o.order_id,
       o.store_id,
       o.order_time,
       count(*) FILTER (e.order_id <> o.order_id AND e.actual_delivery_time > o.order_time)
           AS open_orders,
       count(*) FILTER (e.order_time > o.order_time - INTERVAL 60 MINUTE) AS orders_last_hour
FROM delivery_orders o
JOIN delivery_orders e ON e.store_id = o.store_id AND e.order_time <= o.order_time
GROUP BY ALL
