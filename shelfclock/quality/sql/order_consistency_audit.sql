WITH judged AS (
    SELECT order_id,
           o.store_id,
           actual_delivery_time < order_time AS delivered_before_placed,
           order_time::DATE < opening_date AS store_not_open,
           order_time::DATE < join_date AS rider_not_joined,
           r.store_id <> o.store_id AS rider_of_other_store,
           NOT EXISTS (FROM order_items i WHERE i.order_id = o.order_id) AS no_lines
    FROM delivery_orders o
    LEFT JOIN dark_stores s ON s.store_id = o.store_id
    LEFT JOIN riders r ON r.rider_id = o.rider_id
)
SELECT order_id, rule_name, store_id
FROM judged UNPIVOT (broken FOR rule_name IN (
    delivered_before_placed, store_not_open, rider_not_joined, rider_of_other_store, no_lines
))
WHERE broken
