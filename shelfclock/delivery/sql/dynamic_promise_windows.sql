WITH ranked AS (
    SELECT store_id, traffic_level, minutes, breached,
           count(*) OVER (PARTITION BY store_id, traffic_level) AS timed_orders,
           count(*) OVER (PARTITION BY store_id, traffic_level ORDER BY minutes) AS no_slower
    FROM {{order_conditions}}
    WHERE store_id IS NOT NULL AND minutes IS NOT NULL
),
promises AS (
    SELECT store_id,
           traffic_level,
           min(minutes) FILTER (2 * no_slower >= timed_orders) AS median_minutes,
           min(minutes) FILTER (10 * no_slower >= 9 * timed_orders) AS p90_minutes,
           ceil(p90_minutes)::BIGINT AS promise_minutes
    FROM ranked
    GROUP BY store_id, traffic_level
)
SELECT store_id, traffic_level, timed_orders, median_minutes, p90_minutes, promise_minutes,
       count(*) FILTER (breached) AS breaches_now,
       count(*) FILTER (minutes > promise_minutes) AS breaches_after
FROM ranked
JOIN promises USING (store_id, traffic_level)
GROUP BY ALL
