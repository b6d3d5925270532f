-- Each order with its lateness, its delivery minutes if it is timed, and its store's hourly load.
SELECT *,
       coalesce(actual_delivery_time > promised_delivery_time, false) AS breached,
       order_time::DATE AS order_date,
       hour(order_time)::INT AS order_hour,
       CASE WHEN actual_delivery_time >= order_time
            THEN (epoch_us(actual_delivery_time) - epoch_us(order_time)) / 6e7 END AS minutes,
       CASE WHEN store_id IS NOT NULL AND order_time IS NOT NULL
            THEN count(*) OVER (PARTITION BY store_id, date_trunc('hour', order_time))
       END AS concurrent_orders,
       CASE WHEN concurrent_orders <= 5 THEN 'Low (1-5)'
            WHEN concurrent_orders <= 12 THEN 'Medium (6-12)'
            WHEN concurrent_orders > 12 THEN 'High (13+)' END AS load_bucket
FROM delivery_orders
