WITH hours AS (
    SELECT *, count(flag_id) OVER (PARTITION BY zone ORDER BY hour_start) AS readings_before
    FROM {{conditions_repair}}
),
gaps AS (
    SELECT zone,
           min(hour_start) AS gap_start,
           max(hour_start) + INTERVAL 1 HOUR AS gap_end,
           count(*) AS missing_hours
    FROM hours
    WHERE flag_id IS NULL
    GROUP BY zone, readings_before
)
SELECT g.*, count(order_id) AS orders_affected
FROM gaps g
LEFT JOIN (FROM delivery_orders JOIN dark_stores USING (store_id)) o
       ON o.zone = g.zone AND o.order_time >= gap_start AND o.order_time < gap_end
GROUP BY ALL
