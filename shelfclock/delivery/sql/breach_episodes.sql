WITH bad_hours AS (
    SELECT store_id,
           date_trunc('hour', order_time) AS hour_start,
           count(*) AS placed,
           count(*) FILTER (breached) AS late
    FROM {{order_facts}}
    WHERE store_id IS NOT NULL AND order_time IS NOT NULL
    GROUP BY ALL
    HAVING 2 * late > placed
),
starts AS (
    SELECT b.store_id, b.hour_start AS episode_start
    FROM bad_hours b
    ANTI JOIN bad_hours e
           ON e.store_id = b.store_id AND e.hour_start = b.hour_start - INTERVAL 1 HOUR
)
SELECT b.store_id,
       episode_start,
       max(hour_start) + INTERVAL 1 HOUR AS episode_end,
       count(*) AS bad_hours,
       sum(placed)::BIGINT AS total_orders,
       sum(late)::BIGINT AS breached_orders
FROM bad_hours b
ASOF JOIN starts s ON s.store_id = b.store_id AND b.hour_start >= s.episode_start
GROUP BY b.store_id, episode_start
HAVING count(*) >= 2
