-- Each order once, with the latest reading of its zone and hour, or with the defaults.
SELECT * REPLACE (coalesce(traffic_level, 'medium') AS traffic_level),
       coalesce(weather = 'Rain', false) AS raining
FROM {{order_readings}}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY flag_id DESC) = 1
