WITH grid AS (
    SELECT zone,
           unnest((SELECT range(min(date), max(date) + 1, INTERVAL 1 HOUR)
                   FROM weather_traffic_flags)) AS hour_start
    FROM (SELECT DISTINCT zone FROM dark_stores WHERE zone IS NOT NULL)
)
SELECT g.zone,
       hour_start,
       flag_id,
       coalesce(f.traffic_level, 'medium') AS traffic_level,
       coalesce(f.weather, 'Clear') AS weather,
       f.traffic_level IS NULL OR f.weather IS NULL AS defaulted
FROM grid g
LEFT JOIN weather_traffic_flags f
       ON f.zone = g.zone AND f.date = hour_start::DATE AND f.hour = hour(hour_start)
QUALIFY row_number() OVER (PARTITION BY g.zone, hour_start ORDER BY flag_id DESC) = 1
