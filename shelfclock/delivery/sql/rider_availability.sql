WITH placed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, order_time) AS shift
    FROM delivery_orders WHERE store_id IS NOT NULL AND order_time IS NOT NULL
), crews AS (
    SELECT DISTINCT store_id, shift, rider_id AS member FROM placed WHERE rider_id IS NOT NULL
), trips AS (
    SELECT order_id, rider_id, picked_up_at, returned_at
    FROM rider_trips JOIN delivery_orders USING (order_id) WHERE returned_at > picked_up_at
), counted AS (
    SELECT o.order_id, count(DISTINCT member) AS crew_riders, count(DISTINCT t.rider_id) AS busy
    FROM placed o
    LEFT JOIN crews USING (store_id, shift)
    LEFT JOIN trips t
      ON t.rider_id = member AND picked_up_at <= order_time AND order_time < returned_at
    GROUP BY o.order_id
), pick_ups AS (
    SELECT order_id, min(picked_up_at) AS earliest FROM trips GROUP BY order_id
)
SELECT order_id, store_id, crew_riders, crew_riders - busy AS free_riders,
       (epoch_us(earliest) - epoch_us(order_time)) / 60e6 AS wait_minutes,
       coalesce(actual_delivery_time > promised_delivery_time, false) AS breached
FROM placed JOIN counted USING (order_id) LEFT JOIN pick_ups USING (order_id)
