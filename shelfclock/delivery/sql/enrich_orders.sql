SELECT order_id, flag_id, store_id, zone, order_date, order_hour, concurrent_orders,
       coalesce(traffic_level, 'medium') AS traffic_level,
       coalesce(weather, 'Clear') AS weather
FROM {{order_readings}}
