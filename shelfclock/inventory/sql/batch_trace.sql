-- Every single unit is numbered, on both sides.
WITH received AS (
    SELECT store_id, product_id, stock_id, batch_id,
           row_number() OVER (PARTITION BY store_id, product_id ORDER BY stock_in_date, stock_id)
               AS unit
    FROM (SELECT *, unnest(range(quantity)) FROM inventory_stock WHERE stock_in_date IS NOT NULL)
),
sold AS (
    SELECT store_id, product_id, order_item_id, order_id,
           row_number() OVER (PARTITION BY store_id, product_id ORDER BY order_time, order_item_id)
               AS unit
    FROM (SELECT *, unnest(range(quantity)) FROM {{sold_lines}} WHERE order_time IS NOT NULL)
)
SELECT order_item_id, stock_id, order_id, batch_id, count(*) AS units
FROM sold
LEFT JOIN received USING (store_id, product_id, unit)
GROUP BY ALL
