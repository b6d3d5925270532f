WITH lengths (column_name, max_length) AS (VALUES
    ('city', 50), ('zone', 50), ('product_name', 100), ('category', 50),
    ('batch_id', 20), ('traffic_level', 10), ('weather', 20)
)
SELECT table_name, row_key, column_name, 'too_long' AS problem
FROM {{stored_values}}
JOIN lengths USING (column_name)
WHERE length(field_text) > max_length
UNION ALL
SELECT 'weather_traffic_flags', flag_id, 'hour', 'out_of_range'
FROM weather_traffic_flags
WHERE hour NOT BETWEEN 0 AND 23
UNION ALL
SELECT 'weather_traffic_flags', flag_id, 'traffic_level', 'not_allowed'
FROM weather_traffic_flags
WHERE traffic_level NOT IN ('low', 'medium', 'high')
