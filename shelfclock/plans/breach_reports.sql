-- Three views of lateness; each lists its worst row first.
-- An undelivered order counts among the orders, but not as late.

-- Which stores break their promise most often?
SELECT store_id,
       count(*) AS total_orders,
       count_if(actual_delivery_time > promised_delivery_time) AS breached_orders,
       (100.0 * breached_orders / total_orders)::DECIMAL(5, 2) AS breach_rate_pct
FROM delivery_orders
GROUP BY store_id
ORDER BY breach_rate_pct DESC, store_id NULLS LAST;

/* How much does traffic matter?
   An order counts once for each reading of its zone and hour; without one it is left out. */
WITH hours AS (
    SELECT store_id, order_time::DATE AS date, hour(order_time) AS hour,
           count(*) AS placed, count_if(actual_delivery_time > promised_delivery_time) AS late
    FROM delivery_orders
    GROUP BY ALL
)
SELECT traffic_level,
       sum(placed) AS total_orders,
       sum(late) AS breached_orders,
       (100.0 * breached_orders / total_orders)::DECIMAL(5, 2) AS breach_rate_pct
FROM hours
JOIN dark_stores USING (store_id)
JOIN weather_traffic_flags USING (zone, date, hour)
GROUP BY traffic_level
ORDER BY breach_rate_pct DESC, traffic_level NULLS LAST;

-- And how much does it matter how busy the store's hour was?
WITH hours AS (
    SELECT count(*) AS placed, count_if(actual_delivery_time > promised_delivery_time) AS late
    FROM delivery_orders
    WHERE store_id IS NOT NULL AND order_time IS NOT NULL
    GROUP BY store_id, order_time::DATE, hour(order_time)
)
SELECT if(placed > 12, 'High (13+)', if(placed > 5, 'Medium (6-12)', 'Low (1-5)')) AS load_bucket,
       sum(placed) AS total_orders,
       sum(late) AS breached_orders,
       (100.0 * breached_orders / total_orders)::DECIMAL(5, 2) AS breach_rate_pct
FROM hours
GROUP BY load_bucket
ORDER BY breach_rate_pct DESC, load_bucket;
