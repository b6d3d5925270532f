-- The data lines with their file's header, their unquoted fields and their table's key column.
WITH declared (target_table, names) AS (VALUES
    ('customers', 'customer_id city'),
    ('dark_stores', 'store_id city zone capacity opening_date'),
    ('products', 'product_id product_name category shelf_life_days unit_cost price'),
    ('riders', 'rider_id store_id join_date'),
    ('inventory_stock', 'stock_id store_id product_id stock_in_date quantity batch_id'),
    ('delivery_orders', 'order_id customer_id store_id rider_id order_time '
                        || 'promised_delivery_time actual_delivery_time order_value'),
    ('order_items', 'order_item_id order_id product_id quantity price_at_order'),
    ('weather_traffic_flags', 'flag_id date zone hour traffic_level weather')
),
split AS (
    SELECT *,
           CASE WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+') THEN [
               if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)
           ] END AS fields
    FROM csv_lines
    JOIN declared USING (target_table)
)
SELECT l.line_id, target_table, file_name, l.line_no, l.line_text, l.fields,
       h.fields AS header,
       split_part(l.names, ' ', 1) AS key_name,
       coalesce(list_sort(h.fields) = list_sort(split(l.names, ' '))
                AND len(l.fields) = len(h.fields), false) AS well_formed
FROM split l
LEFT JOIN (FROM split WHERE line_no = 1) h USING (target_table, file_name)
WHERE l.line_no <> 1 AND l.line_text <> ''
