WITH days AS (
    SELECT store_id,
           order_date,
           count(*) AS total_orders,
           count(*) FILTER (breached) AS breached_orders,
           {{breach_rate_pct}} AS breach_rate_pct
    FROM {{order_facts}}
    GROUP BY store_id, order_date
),
weeks AS (
    SELECT d.store_id,
           d.order_date,
           sum(e.total_orders)::BIGINT AS total_orders,
           sum(e.breached_orders)::BIGINT AS breached_orders
    FROM days d
    JOIN days e ON e.store_id = d.store_id AND d.order_date - e.order_date BETWEEN 0 AND 6
    GROUP BY d.store_id, d.order_date
)
SELECT *
FROM days
JOIN (
    SELECT store_id, order_date, total_orders AS orders_7d,
           {{breach_rate_pct}} AS breach_rate_7d_pct
    FROM weeks
) USING (store_id, order_date)
