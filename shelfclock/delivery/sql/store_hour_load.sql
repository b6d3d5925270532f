SELECT store_id, order_date, order_hour, concurrent_orders, load_bucket,
       count(*) FILTER (breached) AS breached_orders
FROM {{order_facts}}
WHERE store_id IS NOT NULL AND order_time IS NOT NULL
GROUP BY ALL
