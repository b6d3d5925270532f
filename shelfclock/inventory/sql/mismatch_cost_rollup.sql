SELECT CASE grouping(city, store_id) WHEN 0 THEN 'store' WHEN 1 THEN 'city' ELSE 'total' END
           AS scope,
       city,
       store_id,
       count(*) AS pairs,
       coalesce(sum(greatest(surplus_units, 0) * unit_cost), 0)::DECIMAL(38, 2) AS excess_cost,
       coalesce(sum(greatest(-surplus_units, 0) * price), 0)::DECIMAL(38, 2) AS shortage_value
FROM {{pair_balance}}
JOIN products USING (product_id)
JOIN dark_stores USING (store_id)
WHERE total_stocked IS NOT NULL
GROUP BY ROLLUP (city, store_id)
