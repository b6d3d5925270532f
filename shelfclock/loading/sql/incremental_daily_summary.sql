SELECT store_id,
       order_time::DATE AS order_date,
       count(*) AS total_orders,
       count(*) FILTER (actual_delivery_time > promised_delivery_time) AS breached_orders,
       {{breach_rate_pct}} AS breach_rate_pct
FROM {{orders_upsert}}
GROUP BY store_id, order_date
