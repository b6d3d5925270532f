SELECT target_table,
       whole AS key_value,
       count(*) AS line_count,
       min(line_id) AS first_line_id,
       max(line_id) AS last_line_id
FROM {{csv_fields}}
WHERE column_name = key_name AND problem IS NULL
GROUP BY ALL
HAVING key_value IS NULL OR line_count > 1
