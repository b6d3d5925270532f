SELECT order_id,
       flag_id,
       CASE coalesce(traffic_level, 'medium') WHEN 'low' THEN 0 WHEN 'medium' THEN 3
                                              WHEN 'high' THEN 9 END AS traffic_minutes,
       if(weather = 'Rain', 4, 0) AS rain_minutes,
       (if(concurrent_orders < 15, 0, concurrent_orders - 15) * 0.4)::DECIMAL(20, 1)
           AS load_minutes,
       (7 + traffic_minutes + rain_minutes + load_minutes)::DECIMAL(20, 1) AS expected_minutes,
       order_time + to_seconds((expected_minutes * 60)::BIGINT) AS expected_delivery_time
FROM {{order_readings}}
