WITH restocks AS (
    SELECT store_id, product_id,
           (SELECT max(order_time)::DATE + 1 FROM delivery_orders)
               + (unnest(range(num_restocks)) * gap_days)::INT AS stock_in_date,
           qty_per_restock AS quantity
    FROM {{restock_plan}}
)
SELECT row_number() OVER (ORDER BY store_id, product_id, stock_in_date) AS stock_id,
       *,
       'B' || stock_id AS batch_id
FROM restocks
WHERE stock_in_date IS NOT NULL
