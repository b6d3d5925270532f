-- Each order with every reading of its zone and hour, or once with nulls if there is none.
SELECT o.*, s.zone, f.flag_id, f.traffic_level, f.weather
FROM {{order_facts}} o
LEFT JOIN dark_stores s USING (store_id)
LEFT JOIN weather_traffic_flags f
       ON f.zone = s.zone AND f.date = o.order_date AND f.hour = o.order_hour
