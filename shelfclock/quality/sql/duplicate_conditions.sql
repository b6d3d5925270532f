SELECT f.zone,
       f.date AS flag_date,
       f.hour AS flag_hour,
       count(DISTINCT flag_id) AS readings,
       max(flag_id) AS latest_flag_id,
       count(DISTINCT (f.traffic_level, f.weather)) > 1 AS conflicting,
       count(DISTINCT order_id) AS orders_affected,
       count(order_id) - orders_affected AS extra_counts
FROM weather_traffic_flags f
LEFT JOIN {{order_readings}} USING (flag_id)
WHERE f.zone IS NOT NULL AND f.date IS NOT NULL AND f.hour IS NOT NULL
GROUP BY f.zone, f.date, f.hour
HAVING readings > 1
