SELECT CASE WHEN order_hour IN (12, 13) OR order_hour BETWEEN 18 AND 21 THEN 'peak'
            WHEN order_hour BETWEEN 8 AND 22 THEN 'regular'
            WHEN order_hour <= 5 THEN 'night'
            ELSE 'quiet' END AS day_part,
       isodow(order_date) >= 6 AS weekend,
       count(*) AS total_orders,
       count(*) FILTER (breached) AS breached_orders,
       {{breach_rate_pct}} AS breach_rate_pct
FROM {{order_facts}}
WHERE order_time IS NOT NULL
GROUP BY day_part, weekend
