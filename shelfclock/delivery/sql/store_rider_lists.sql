SELECT store_id,
       count(rider_id) AS rider_count,
       list_sort(list_distinct(list(rider_id))) AS rider_ids
FROM dark_stores
FULL JOIN riders USING (store_id)
WHERE store_id IS NOT NULL
GROUP BY store_id
