SELECT CASE WHEN order_date < join_date THEN -1
            ELSE (order_date - join_date) // 30 END::INT AS tenure_band,
       count(DISTINCT rider_id) AS riders,
       count(*) AS total_orders,
       count(*) FILTER (breached) AS breached_orders,
       {{breach_rate_pct}} AS breach_rate_pct
FROM {{order_facts}}
LEFT JOIN riders USING (rider_id)
GROUP BY tenure_band
