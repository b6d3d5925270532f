WITH placements AS (
    SELECT DISTINCT order_id, store_id, order_time
    FROM order_updates
    WHERE store_id IS NOT NULL AND order_time IS NOT NULL
),
windows AS (
    SELECT store_id,
           time_bucket(INTERVAL 15 MINUTE, order_time) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM placements
)
SELECT store_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS placements
FROM windows
GROUP BY ALL
HAVING count(*) >= 13
