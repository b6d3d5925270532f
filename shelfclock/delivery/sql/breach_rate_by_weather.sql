SELECT weather,
       count(*) AS total_orders,
       count(*) FILTER (breached) AS breached_orders,
       {{breach_rate_pct}} AS breach_rate_pct
FROM {{order_readings}}
WHERE flag_id IS NOT NULL
GROUP BY weather
ORDER BY breach_rate_pct DESC, weather NULLS LAST
