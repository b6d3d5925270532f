WITH estimated AS (
    SELECT store_id,
           minutes,
           7 + CASE traffic_level WHEN 'low' THEN 0 WHEN 'high' THEN 9 ELSE 3 END
             + if(raining, 4, 0)
             + 0.4 * greatest(concurrent_orders - 15, 0) AS estimate
    FROM {{order_conditions}}
    WHERE store_id IS NOT NULL AND minutes IS NOT NULL
),
fitted AS (
    SELECT *, least(8, greatest(-5, avg(minutes - estimate) OVER (PARTITION BY store_id))) AS effect
    FROM estimated
)
SELECT store_id,
       count(*) AS timed_orders,
       max(effect) AS store_effect,
       avg(abs(minutes - estimate)) AS error_before,
       avg(abs(minutes - greatest(estimate + effect, 2))) AS error_after
FROM fitted
GROUP BY store_id
