WITH risks AS (
    SELECT store_id, breached, avg(breached::INT) OVER (PARTITION BY traffic_level, raining) AS risk
    FROM {{order_conditions}}
    WHERE store_id IS NOT NULL
)
SELECT store_id,
       count(*) AS total_orders,
       count(*) FILTER (breached) AS breached_orders,
       sum(risk) AS expected_breaches,
       breached_orders / nullif(expected_breaches, 0) AS breach_ratio
FROM risks
GROUP BY store_id
ORDER BY breach_ratio DESC NULLS LAST, store_id
