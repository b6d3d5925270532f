SELECT store_id,
       product_id,
       coalesce(sum(quantity), 0)::BIGINT AS total_sold,
       count(DISTINCT order_id) AS order_count,
       min(order_time) AS first_sold,
       max(order_time) AS last_sold
FROM {{sold_lines}}
ANTI JOIN inventory_stock USING (store_id, product_id)
GROUP BY ALL
