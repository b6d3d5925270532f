WITH numbered AS (
    SELECT customer_id, breached,
           row_number() OVER (PARTITION BY customer_id ORDER BY order_time, order_id) AS turn
    FROM {{order_facts}}
    WHERE customer_id IS NOT NULL AND order_time IS NOT NULL
),
streaks AS (
    SELECT *,
           turn - max(if(breached, 0, turn)) OVER (PARTITION BY customer_id ORDER BY turn) AS streak
    FROM numbered
)
SELECT customer_id,
       city,
       count(*) AS total_orders,
       count(*) FILTER (breached) AS breached_orders,
       max(streak) AS longest_streak,
       max_by(streak, turn) AS current_streak
FROM streaks
LEFT JOIN customers USING (customer_id)
GROUP BY ALL
HAVING longest_streak >= 3
