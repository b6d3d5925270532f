SELECT traffic_level,
       if(raining, 'yes', 'no') AS rain,
       load_bucket,
       count(*) AS total_orders,
       count(*) FILTER (breached) AS breached_orders,
       {{breach_rate_pct}} AS breach_rate_pct
FROM {{order_conditions}}
WHERE store_id IS NOT NULL AND order_time IS NOT NULL
GROUP BY CUBE (traffic_level, rain, load_bucket)
HAVING total_orders > 0
