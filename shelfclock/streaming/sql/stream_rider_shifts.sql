WITH pauses AS (
    SELECT rider_id, order_time, breached,
           order_time > lag(order_time) OVER in_turn + INTERVAL 120 MINUTE AS after_pause
    FROM {{order_facts}}
    WHERE rider_id IS NOT NULL AND order_time IS NOT NULL
    WINDOW in_turn AS (PARTITION BY rider_id ORDER BY order_time)
),
numbered AS (
    SELECT *,
           count(*) FILTER (after_pause) OVER (PARTITION BY rider_id ORDER BY order_time) AS shift
    FROM pauses
)
SELECT rider_id,
       min(order_time) AS shift_start,
       max(order_time) AS shift_end,
       count(*) AS total_orders,
       count(*) FILTER (breached) AS breached_orders
FROM numbered
GROUP BY rider_id, shift
