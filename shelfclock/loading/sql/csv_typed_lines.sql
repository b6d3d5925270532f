-- Every data line with the typed values that later steps need, and its own first fault.
WITH typed AS (
    SELECT line_id,
           max(whole) FILTER (column_name = key_name) AS key_value,
           max(whole) FILTER (column_name = 'order_id') AS order_id,
           max(whole) FILTER (column_name = 'customer_id') AS customer_id,
           max(whole) FILTER (column_name = 'store_id') AS store_id,
           max(whole) FILTER (column_name = 'rider_id') AS rider_id,
           max(whole) FILTER (column_name = 'product_id') AS product_id,
           max(whole) FILTER (column_name = 'quantity') AS quantity,
           max(time) FILTER (column_name = 'order_time') AS order_time,
           max(time) FILTER (column_name = 'promised_delivery_time') AS promised_delivery_time,
           max(time) FILTER (column_name = 'actual_delivery_time') AS actual_delivery_time,
           max(money) FILTER (column_name = 'order_value') AS order_value,
           (count(*) FILTER (problem IN ('bad_spelling', 'too_large', 'too_long')))::INT
               AS invalid_fields,
           count(problem) AS problems
    FROM (
        SELECT *,
               CASE WHEN kind = 'time' THEN field_text[:26]::TIMESTAMP END AS time,
               CASE WHEN declared = 'money' AND kind <> 'empty' AND problem IS NULL
                    THEN regexp_extract(field_text, '-?[0-9]+(\.[0-9]{1,3})?')::DECIMAL(10, 2)
               END AS money
        FROM {{csv_fields}}
    )
    GROUP BY line_id
)
SELECT * EXCLUDE (fields, header),
       CASE WHEN NOT well_formed THEN 'malformed'
            WHEN invalid_fields > 0 THEN 'invalid_field'
            WHEN key_value IS NULL THEN 'empty_key'
            WHEN problems > 0 THEN 'failed_check' END AS fault
FROM {{csv_data_lines}}
LEFT JOIN typed USING (line_id)
