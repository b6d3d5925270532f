SELECT city,
       count(*) AS store_count,
       list_sort(list(store_id)) AS store_ids,
       list_sort(list_distinct(list(zone))) AS zones
FROM dark_stores
WHERE city IS NOT NULL
GROUP BY city
