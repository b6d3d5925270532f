SELECT store_id,
       count(*) AS total_orders,
       count(*) FILTER (actual_delivery_time IS NULL) AS open_orders,
       count(*) FILTER (actual_delivery_time > promised_delivery_time) AS breached_orders,
       {{breach_rate_pct}} AS breach_rate_pct
FROM {{latest_updates}}
GROUP BY store_id
ORDER BY breach_rate_pct DESC, store_id NULLS LAST
