SELECT line_id, order_id, customer_id, store_id, rider_id,
       order_time, promised_delivery_time, actual_delivery_time, order_value, invalid_fields
FROM {{csv_typed_lines}}
WHERE target_table = 'delivery_orders' AND well_formed
